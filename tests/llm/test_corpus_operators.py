"""Scoring, mixing, packing, search and counting. All texts are made up."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import best_term_search, sequence_packing, site_quality, source_mix, token_attribution, toxic_spans
from ledgerloom.llm.token_ids import encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, "a  b \n c\t", " ", "\n\n\n", "long " * 3000, "naïve café 😀 x", "<|endoftext|> is text", "  lead", "trail  "]


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_insults_are_learned_and_located(spark):
    rng = random.Random(1)
    marks = [int(i % 4 == 0) for i in range(300)]
    texts = [f"{prose(rng, 20)} {'vilewort' if bad else 'kindly'} {prose(rng, 20)}" for bad in marks]
    model = toxic_spans.train(texts[:200], np.array(marks[:200]))
    rows = toxic_spans.score_documents(table(spark, texts + ODD), model).collect()
    assert [r.predicted for r in rows[200:300]] == marks[200:] and all(r.predicted == 0 for r in rows[300:])
    span = rows[200].toxic_spans[0]
    assert texts[200][span.start : span.stop] == "vilewort"


def test_without_toxic_examples_nothing_is_rejected(spark):
    model = toxic_spans.train(["some text"], np.array([0]))
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in toxic_spans.score_documents(table(spark, ODD), model).collect())


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    score, moves = rng.normal(size=(5, 1)), rng.normal(size=(2, 2))
    marginal, _ = toxic_spans.forward_backward(score, np.ones((5, 1), bool), moves)
    total, weight = np.zeros(5), 0.0
    for code in range(32):
        tags = np.array([code >> t & 1 for t in range(5)])
        w = np.exp((score[:, 0] * tags).sum() + moves[tags[:-1], tags[1:]].sum())
        total, weight = total + w * tags, weight + w
    assert np.allclose(marginal[:, 0], total / weight)


def test_chains_of_a_text_pass_their_messages_on():
    rng = np.random.default_rng(9)
    texts = [prose(random.Random(9), n) for n in (300, 5, 128, 700)]
    found = toxic_spans._words_of(texts)
    features = np.unique(toxic_spans._features(found))
    model = toxic_spans._model(features, rng.normal(size=len(features)), rng.normal(size=(2, 2)) * 3)
    got = toxic_spans.word_marginals(found, model)
    for row in range(4):
        own = toxic_spans.Words(*(x[found.row == row] for x in found))
        at = [toxic_spans._bucket(f) for f in toxic_spans._features(own)]
        score = sum(np.where(model.keys[a] == f, model.weights[a], toxic_spans.UNSEEN) for a, f in zip(at, toxic_spans._features(own)))
        whole, _ = toxic_spans.forward_backward(score[:, None], np.ones((len(score), 1), bool), model.transitions)
        assert np.allclose(got[found.row == row], whole[:, 0])


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    docs = table(spark, [prose(rng, rng.randint(1, 80)) for _ in range(400)] + ODD, ("a", "a", "a", "b", None, "é", "a", "z", "a"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    sized = docs.select(F.col("doc_id").alias("id"), "source", source_mix.word_count(F.col("text")).alias("size"), F.lit(1.0).alias("quality"))
    rows = source_mix.mix_sources(sized).collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = expected_targets(sizes)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert abs(own[0].target - want[source]) < 1e-6 and abs(sum(r.taken for r in own) - want[source]) <= 0.5
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    mixed = source_mix.mixed_documents(docs, labels)
    assert mixed.schema == docs.schema and mixed.where("n_chars <> length(text)").count() == 0
    again = source_mix.mixed_documents(docs, labels)
    assert mixed.exceptAll(again).count() == 0
    assert source_mix.mix_sources(sized.limit(0)).count() == 0


def test_packing_keeps_every_token_and_fills_sequences(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 900)) for _ in range(300)] + ODD
    docs = table(spark, texts)
    rows = sequence_packing.pack_documents(docs, TOKENIZER).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.02 * total / 1024 + 1
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    want = sorted(i for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False) for i in [*x.ids, 2])
    sequences = sequence_packing.sequence_tokens(docs, TOKENIZER).collect()
    assert sorted(i for r in sequences for i in r.ids) == want


def test_every_capacity_is_respected():
    lengths = np.random.default_rng(5).integers(1, 60, 500)
    number, _ = sequence_packing.best_fit(lengths, 100, 3, 4000)
    assert np.bincount(number, lengths).max() <= 100 and np.bincount(number).max() <= 3
    assert np.bincount(number, lengths**2).max() <= 4000


def test_search_matches_full_sort(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (3000, 6))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    got = {}
    for r in best_term_search.search(rows, rows.where("id % 100 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    for query in range(0, 3000, 100):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != query][:5]
        assert [got[query][k + 1] for k in range(5)] == [(i, score[i]) for i in best]


def test_ids_equal_those_of_the_stored_tokenizer():
    # Made-up texts: mixed scripts and white space, a special token's string, runs too long for the faster encoder.
    texts = ["", " a  b\n\n\tc ", "it's 12.5% \u00e9t\u00e9 \u4e16\u754c \U0001f600", "x<|endoftext|>y", "ab" * 3000, "a" + " " * 5000 + "b", "\x1c\x85 \u2003z"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    want = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder(TOKENIZER).encode(texts)] == want


def test_paragraph_tokens_add_up(spark):
    rows = token_attribution.paragraph_tokens(table(spark, ["one two\nthree\n\nfour", *ODD]), TOKENIZER).collect()
    first = [r for r in rows if r.doc_id == 0]
    assert [(r.start, r.stop) for r in first] == [(0, 8), (8, 14), (14, 15), (15, 19)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(["one two\nthree\n\nfour", *ODD]):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert own[-1].stop == len(text or "")


def test_sites_lend_evidence_to_their_documents(spark):
    rng = random.Random(7)
    texts = [prose(rng, 60) if i % 3 else "AA!! " * 60 for i in range(240)] + ODD
    docs = table(spark, texts, ("good", "good", "bad")).select(F.col("doc_id").alias("id"), F.col("source").alias("site"), F.col("lang").alias("section"), "text")
    labels = docs.where("id < 150").select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(1).alias("quality"))
    rows = {r.id: r for r in site_quality.quality(docs, labels).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].keep == bool(i % 3) for i in range(150, 240))
    assert site_quality.quality(docs.limit(0), labels).count() == 0

"""Near-duplicate, passage and vector deduplication against brute force. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import banded_links
from ledgerloom.llm.dart_minhash import keep_one_of_each_class, near_duplicate_classes
from ledgerloom.llm import embedding_cells
from ledgerloom.llm.embedding_cells import near_duplicate_vectors
from ledgerloom.llm.repeated_passages import cut_repeated_passages, documents_without_repeats
from ledgerloom.session import stage_table

DOCS = "doc_id long, text string, lang string, id long"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def edited(rng, text, changes):
    words = text.split()
    for at in rng.sample(range(len(words)), changes):
        words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    texts = [prose(rng, 200) for _ in range(30)]
    texts += [edited(rng, texts[0], 3) for _ in range(12)] + [texts[1]] * 5 + [texts[2].upper()]
    texts += ["", "", None, None, "word", "Word!", "x " * 4000, "é" * 500, "ab " + "é" * 500, "\n\n", prose(rng, 20_000)]
    return [(i, text, "en", 7) for i, text in enumerate(texts)]


def test_classes_hold_edited_and_equal_texts(spark, docs):
    rows = {r.doc_id: r for r in near_duplicate_classes(spark.createDataFrame(docs, DOCS)).collect()}
    assert len(rows) == len(docs)
    assert {rows[i].class_id for i in range(30, 42)} == {0}
    assert {rows[i].class_id for i in range(42, 47)} == {1} and rows[1].n_copies == 6
    assert rows[47].class_id == 2
    assert [rows[i].class_id for i in range(3, 30)] == list(range(3, 30))
    empty, null = rows[48], rows[50]
    assert empty.class_id == rows[49].class_id == 48 and null.class_id == rows[51].class_id == 50
    assert rows[52].class_id == rows[53].class_id == 52


def test_one_document_of_each_class_stays(spark, docs):
    table = spark.createDataFrame(docs, DOCS)
    kept = keep_one_of_each_class(table)
    assert kept.schema == table.schema
    assert {r.doc_id for r in kept.collect()} == {*range(30), 48, 50, 52, 54, 55, 56, 57, 58}


def test_large_buckets_are_compared_block_by_block(spark):
    rng = random.Random(2)
    text = prose(rng, 120)
    signature = [[1, 2, 3, 4]] * 40
    sketches = spark.createDataFrame([(i, [5], s) for i, s in enumerate(signature)], "id long, bands array<long>, signature array<long>")
    pairs = {(r.a, r.b) for r in banded_links.candidate_pairs(sketches, 0.6, block=7).collect()}
    reached, todo = {0}, [0]
    while todo:
        at = todo.pop()
        new = {x for pair in pairs if at in pair for x in pair} - reached
        reached |= new
        todo += new
    assert reached == set(range(40)) and len(pairs) < 40 * 39 / 2 and text


def test_edited_copies_stay_with_their_original(spark):
    rng = random.Random(7)
    original = prose(rng, 104)  # 100 runs of five words
    texts = [original]
    for _ in range(150):  # two edits each: 0.82 like the original, below 0.8 like most of each other
        words = original.split()
        for at in (rng.randint(5, 45), rng.randint(55, 98)):
            words[at] = prose(rng, 1) + "x"
        texts.append(" ".join(words))
    signature = [[1, 2, 3, 4]] * len(texts)  # the estimate cannot tell them apart
    rows = [(i + 1 if i else 1000, [5], s, len(texts[i])) for i, s in enumerate(signature)]
    sketches = spark.createDataFrame(rows, "id long, bands array<long>, signature array<long>, bytes long")
    table = spark.createDataFrame([(r[0], t) for r, t in zip(rows, texts)], "id long, text string")
    found = banded_links.links(sketches, lambda units: table.join(units, "id"), 0.8, 5, 0.5)
    linked = {x for r in found.collect() for x in r}
    assert linked == {r[0] for r in rows} and found.count() == len(rows) - 1
    members = banded_links.deal_groups(sketches.withColumn("group", F.lit(1).cast("long")), block=40)
    assert members.count() > len(rows)
    blocks = banded_links.exact_links(table.join(members, "id"), 0.8, 5, 0.5).collect()
    assert {x for r in blocks for x in r} == linked


def brute_force_cut(texts):
    seen = {}
    for text in texts.values():
        for p in range(len(text) - 199):
            seen[text[p : p + 200]] = seen.get(text[p : p + 200], 0) + 1
    out = {}
    for key, text in texts.items():
        keep = bytearray(b"\1") * len(text)
        for p in range(len(text) - 199):
            if seen[text[p : p + 200]] > 1:
                keep[p : p + 200] = bytes(200)
        out[key] = bytes(b for b, k in zip(text, keep) if k), sum(1 for x in bytes(keep).split(b"\1") if x)
    return out


def test_repeated_passages_match_brute_force(spark, docs):
    rng = random.Random(3)
    shared = prose(rng, 60)
    more = [(100 + i, prose(rng, 30 + i) + shared[i : 230 + 3 * i] + prose(rng, 40), "en", 1) for i in range(25)]
    more += [(200, shared[:199] + "|" + shared[:199], "en", 1), (201, "ab" * 150, "en", 1), (202, "z" * 200, "en", 1)]
    rows = [r for r in docs if r[0] < 58] + more
    got = {r.doc_id: r for r in cut_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    want = brute_force_cut({r[0]: (r[1] or "").encode() for r in rows})
    assert {i: (bytes(r.kept or b""), len(r.spans)) for i, r in got.items()} == want
    assert hashlib.sha256(got[202].kept).digest() == hashlib.sha256(b"z" * 200).digest()


def test_texts_stay_valid_and_other_columns_unchanged(spark):
    text = "é" * 150 + "xy"
    table = spark.createDataFrame([(1, text, "fr", 3), (2, "a" + text, "fr", 4), (3, None, None, None)], DOCS)
    out = documents_without_repeats(table)
    rows = {r.doc_id: r for r in out.collect()}
    assert out.schema == table.schema and rows[3].text is None and rows[2].id == 4
    assert rows[1].text == "" and rows[2].text == "a"


@pytest.mark.parametrize("block", [8192, 16])
def test_vector_links_match_brute_force(spark, block):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    vectors = np.r_[base, base[:20] + rng.normal(size=(20, 8)) * 0.2, base[:5], base[:3] * 2]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table, "vec_id", "embedding", block=block).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.array([min(group[i], *group[linked[i]], group[i]) for i in range(len(unit))])
    assert [got[i].n_links for i in range(len(unit))] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(len(unit))] == group.tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_vectors_are_stored_once_however_many_cells_they_border(spark, monkeypatch):
    stored = {}

    def stage(df, label):
        stored[label] = stage_table(df, label)
        return stored[label]

    monkeypatch.setattr(embedding_cells, "stage_table", stage)
    monkeypatch.setattr(embedding_cells, "CELL", 50)
    vectors = np.random.default_rng(3).normal(size=(400, 16))
    vectors = np.r_[vectors, vectors[:100] + 0.02]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(table, "vec_id", "embedding", block=30).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [got[i] for i in range(500)] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()
    assert stored["cells"].count() == 500 and stored["cells"].select("cell").distinct().count() > 5

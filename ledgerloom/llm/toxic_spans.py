"""Toxic words and documents by a linear-chain conditional random field.

Training data mark whole documents, so words are labelled first: a word, or a word beginning, is
toxic if it occurs in toxic documents so much more often than their share explains that chance is
ruled out. The field learns from these labelled words to tag words by their spelling and by the tag
of the word before. Forward-backward marginals give each word its probability; the most suspicious
word of a document, calibrated on the training documents, gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text_arrays import Words, mix, shingles, slices, text_bytes, words

#: Texts are cut into chains of so many words, which numpy runs side by side; messages pass from one to the next.
CHAIN = 128
BUCKETS = 1 << 18
#: Log weight of a word or word beginning that training has not seen.
UNSEEN = -2.0
#: Training documents read at most, toxic and others each.
MAX_TOXIC, MAX_OTHER = 700, 1300
#: Of the training chains without a toxic word, one in so many is learned from, with that weight.
CLEAN_SHARE = 16
FLAGGED = 0.5
#: Words that may be labelled toxic by chance, per round and all words together.
CHANCE = 0.5


class ToxicityModel(NamedTuple):
    """Weights of word features, log transition weights [before, now], and the calibration line.

    A feature has the bucket of its hash if ``keys`` there names it; the heavier of two that meet stays.
    """

    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    calibration: tuple[float, float]


def _features(found: Words) -> np.ndarray:
    """Two 64-bit features per word: its spelling and its first bytes."""
    return np.stack([found.hash, mix(found.prefix ^ np.uint64(0x5DEECE66D))])


def _bucket(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(46)).astype(np.int64)


def _model(features: np.ndarray, weights: np.ndarray, transitions: np.ndarray) -> ToxicityModel:
    order = np.argsort(weights, kind="stable")
    keys, table = np.zeros(BUCKETS, np.uint64), np.full(BUCKETS, UNSEEN)
    keys[_bucket(features[order])], table[_bucket(features[order])] = features[order], weights[order]
    return ToxicityModel(keys, table, transitions, (0.0, 1.0))


def _chains(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each word in a time-major (CHAIN, chains) table, and the number of chains of each text with words."""
    if not len(row):
        return row, row
    begin = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    length = np.diff(np.r_[begin, len(row)])
    place = np.arange(len(row)) - np.repeat(begin, length)
    chains = -(-length // CHAIN)
    first = np.repeat(np.cumsum(chains) - chains, length)
    return place % CHAIN * chains.sum() + first + place // CHAIN, chains


def _messages(score: np.ndarray, real: np.ndarray, transitions: np.ndarray, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each chain say about its first and its last tag, each (2, chains).

    ``chains`` counts the neighbouring chains of each text. A chain is first summed up as a 2 x 2 table, the
    weight of ending with one tag after beginning with another; then texts pass messages along their tables.
    """
    before, after = np.full((2, score.shape[1]), 0.5), np.ones((2, score.shape[1]))
    several = np.repeat(chains > 1, chains)
    if not several.any():
        return before, after
    move, toxic, real = np.exp(transitions), np.exp(np.clip(score[:, several], -30, 30)), real[:, several]
    through = np.zeros((2, 2, toxic.shape[1]))
    through[0, 0], through[1, 1] = 1, toxic[0]
    for t in range(1, len(toxic)):
        now = np.einsum("abn,bc->acn", through, move)
        now[:, 1] *= toxic[t]
        through = np.where(real[t], now / now.sum((0, 1)), through)
    table = np.zeros((2, 2, score.shape[1]))
    table[:, :, several] = through
    first = np.cumsum(chains) - chains
    order = np.argsort(-chains, kind="stable")
    first, longer = first[order], np.searchsorted(-chains[order], -np.arange(chains.max()))  # texts with more than k chains
    for k in range(1, chains.max()):
        at = first[: longer[k]] + k
        now = np.einsum("an,abn,bc->cn", before[:, at - 1], table[:, :, at - 1], move)
        before[:, at] = now / now.sum(0)
    for k in range(chains.max() - 1, 0, -1):
        at = first[: longer[k]] + k
        now = np.einsum("ab,bcn,cn->an", move, table[:, :, at], after[:, at])
        after[:, at - 1] = now / now.sum(0)
    return before, after


def forward_backward(
    score: np.ndarray, real: np.ndarray, transitions: np.ndarray, chains: np.ndarray | None = None, weight: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of the toxic tag at each (time, chain), and the summed marginals of tag pairs.

    ``score`` is the log weight of the toxic tag against the other; ``real`` is false where a chain
    has ended. ``chains`` counts the chains that make up each text; without it each stands alone.
    ``weight`` says how much the pairs of a chain count. Messages are normalized, so they stay in range.
    """
    move = np.exp(transitions)
    toxic = np.exp(np.clip(score, -30, 30))
    steps, n = score.shape
    ahead = np.empty((steps, 2, n))
    back = np.ones((steps, 2, n))
    now, back[-1] = _messages(score, real, transitions, np.ones(n, int) if chains is None else chains)
    for t in range(steps):
        if t:
            now = np.stack([now[0] * move[0, 0] + now[1] * move[1, 0], now[0] * move[0, 1] + now[1] * move[1, 1]])
        now[1] *= toxic[t]
        now /= now.sum(0)
        ahead[t] = now
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        later = np.stack([back[t, 0], back[t, 1] * toxic[t]])
        later = np.where(real[t], later, 1.0)
        joint = ahead[t - 1][:, None] * move[:, :, None] * later[None]
        total = joint.sum((0, 1))
        pairs += (joint / total * (real[t] * weight)).sum(2)
        message = np.stack([move[0, 0] * later[0] + move[0, 1] * later[1], move[1, 0] * later[0] + move[1, 1] * later[1]])
        back[t - 1] = np.where(real[t], message / message.sum(0), 1.0)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


def word_marginals(found: Words, model: ToxicityModel) -> np.ndarray:
    """Probability of the toxic tag for each word."""
    slot, chains = _chains(found.row)
    n = int(chains.sum())
    if not n:
        return np.zeros(0)
    score, real = np.zeros(CHAIN * n), np.zeros(CHAIN * n, bool)
    for feature in _features(found):
        at = _bucket(feature)
        score[slot] += np.where(model.keys[at] == feature, model.weights[at], UNSEEN)
    real[slot] = True
    marginal, _ = forward_backward(score.reshape(CHAIN, n), real.reshape(CHAIN, n), model.transitions, chains)
    return marginal.ravel()[slot]


def _telling(feature: np.ndarray, row: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``size`` feature values occur in toxic documents more often than chance could make any of them."""
    pair = np.unique(feature.astype(np.int64) * len(toxic) + row)
    value, of = pair // len(toxic), pair % len(toxic)
    seen, hit = np.bincount(value, minlength=size), np.bincount(value, weights=toxic[of], minlength=size)
    share = np.clip(hit / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    base = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    surprise = seen * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    return (share > max(0.8, base)) & (surprise > np.log(np.count_nonzero(seen) / CHANCE + 1))


def _words_of(texts: list[str]) -> Words:
    """Words of all texts, found slice by slice so that the driver never holds their bytes as numbers at once."""
    parts, row = [words(*text_bytes(pa.array([], pa.string())))], 0
    for part in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])], "text", 1 << 20):
        found = words(*text_bytes(part["text"]))
        parts.append(found._replace(row=found.row + row))
        row += part.num_rows
    return Words(*map(np.concatenate, zip(*parts)))


def _first_copies(found: Words, n: int) -> np.ndarray:
    """False for texts that share about half of their runs of five words, or more, with an earlier one."""
    row, run = shingles(found.hash, found.row, 5)
    begin = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else row
    smallest = np.zeros((n, 16), np.uint64)
    for k in range(16):
        if len(row):
            smallest[row[begin], k] = np.minimum.reduceat(mix(run ^ np.uint64(k + 1)), begin)
    return np.array([not i or (smallest[:i] == smallest[i]).sum(1).max() < 8 for i in range(n)], bool)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 60) -> ToxicityModel:
    """Fit a model to whole texts and their 0/1 marks. Near-copies of a text count once.

    Without toxic examples the model tags nothing and scores every document 0.5 or less.
    """
    found = _words_of(texts)
    once = _first_copies(found, len(texts))
    use = once[found.row] if len(texts) else np.zeros(0, bool)
    found = Words(*(x[use] for x in found))
    names, numbers = np.unique(_features(found), return_inverse=True)
    numbers = numbers.reshape(2, -1).astype(np.int32)
    ids = np.cumsum(once) - 1
    marks = toxic[once].astype(float)
    if not len(found.row) or not marks.any():
        return _model(names[:0], np.zeros(0), np.zeros((2, 2)))
    tag = np.zeros(len(found.row), bool)
    # A passage that several documents share says no more about its words than one document does.
    context = mix(np.r_[found.hash[-1:], found.hash[:-1]]) + mix(found.hash + np.uint64(1)) + mix(np.r_[found.hash[1:], found.hash[:1]] + np.uint64(2))
    novel = np.zeros(len(tag), bool)
    novel[np.unique(context, return_index=True)[1]] = True
    open_rows, more = np.ones(len(marks), bool), True
    while more:  # documents explained by the words found so far make room for rarer words
        use = open_rows[ids[found.row]] & novel
        row = (np.cumsum(open_rows) - 1)[ids[found.row][use]]
        fresh = np.zeros(len(tag), bool)
        for feature in numbers:
            fresh |= _telling(feature[use], row, marks[open_rows], len(names))[feature]
        fresh &= (toxic[found.row] > 0) & ~tag
        tag |= fresh
        open_rows[ids[found.row[fresh]]] = False
        more = fresh.any() and marks[open_rows].any()

    slot, chains = _chains(found.row)
    n = int(chains.sum())
    real, gold = np.zeros(CHAIN * n, bool), np.zeros(CHAIN * n)
    real[slot], gold[slot] = True, tag
    marked = gold.reshape(CHAIN, n).any(0)
    keep = np.flatnonzero(marked | (np.arange(n) % CLEAN_SHARE == 0))
    weight = np.where(marked[keep], 1.0, CLEAN_SHARE)  # a clean chain stands for those left out
    feature = np.zeros((2, CHAIN * n), np.int32)
    feature[:, slot] = numbers
    feature = feature.reshape(2, CHAIN, n)[:, :, keep]
    real, gold = real.reshape(CHAIN, n)[:, keep], gold.reshape(CHAIN, n)[:, keep]
    seen = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            seen[a, b] = (((gold[:-1] == a) & (gold[1:] == b) & real[1:]) * weight).sum()

    weights, moves = np.full(len(names), UNSEEN), np.zeros((2, 2))
    scale, scale_moves = np.full(len(names), 1e-3), np.full((2, 2), 1e-3)
    for _ in range(rounds):  # gradient ascent on the likelihood, one step size per weight
        marginal, pairs = forward_backward(weights[feature].sum(0), real, moves, weight=weight)
        error = ((gold - marginal) * real * weight).ravel()
        slope = sum(np.bincount(f.ravel(), weights=error, minlength=len(names)) for f in feature) - 0.01 * (weights - UNSEEN)
        scale += slope**2
        weights += slope / np.sqrt(scale)
        slope = seen - pairs - 0.01 * moves
        scale_moves += slope**2
        moves += 0.3 * slope / np.sqrt(scale_moves)
    model = _model(names, weights, moves)
    peak = np.full(len(marks), -12.0)
    np.maximum.at(peak, ids[found.row], _log_odds(word_marginals(found, model)))
    line = np.zeros(2)
    design = np.stack([np.ones_like(peak), peak])
    for _ in range(30):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(line @ design, -30, 30)))
        line += np.linalg.solve((design * p * (1 - p)) @ design.T + np.eye(2) * 0.1, design @ (marks - p) - 0.1 * line)
    return model._replace(calibration=(float(line[0]), float(max(line[1], 1e-3))))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 6e-6, 1 - 6e-6)
    return np.log(p / (1 - p))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted, toxic_spans) for every row of ``docs``.

    ``score`` lies between 0 and 1, ``predicted`` is 1 from 0.5 on, and ``toxic_spans`` gives the
    characters [start, stop) of each run of words tagged toxic. A text without words, null
    included, has no spans and the score of the least suspicious text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intercept, slope = shared.value.calibration
        for part in slices(batches, "text"):
            data, at = text_bytes(part["text"])
            found = words(data, at)
            marginal = word_marginals(found, shared.value)
            peak = np.full(part.num_rows, -12.0)
            np.maximum.at(peak, found.row, _log_odds(marginal))
            score = 1 / (1 + np.exp(-np.clip(intercept + slope * peak, -700, 700)))
            spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
            bad = np.flatnonzero(marginal >= FLAGGED)
            for first, last in _runs(bad, found.row):
                row = int(found.row[first])
                start, stop = (np.count_nonzero(data[at[row] : end] & 0xC0 != 0x80) for end in (found.start[first], found.end[last]))
                spans[row].append({"start": start, "stop": stop})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(spans, kind)],
                ["doc_id", "score", "predicted", "toxic_spans"],
            )

    schema = "doc_id long, score double, predicted int, toxic_spans array<struct<start:int,stop:int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _runs(place: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of neighbouring places within one row."""
    if len(place):
        fresh = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (row[place[1:]] != row[place[:-1]])])
        yield from zip(place[fresh].tolist(), place[np.r_[fresh[1:], len(place)] - 1].tolist())


def held_out() -> Column:
    """A fifth of the documents, by the checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents that are not held out: 700 toxic and 1,300 others at most.

    The documents are those with the smallest hashes of their ids. Null labels are ignored.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = usable.where("toxic = 1").orderBy(order).limit(MAX_TOXIC).unionByName(usable.where("toxic = 0").orderBy(order).limit(MAX_OTHER))
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "toxic_spans")


def documents_not_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; all others stay unchanged."""
    key = F.xxhash64("text")  # the score depends on the text alone, and ids may be null
    scored = score_documents(docs.select(key.alias("doc_id"), "text"), learn_from_labels(docs, labels))
    toxic = scored.where("predicted = 1").select(F.col("doc_id").alias("key"))
    return docs.select(key.alias("key"), F.struct("*").alias("row")).join(toxic, "key", "left_anti").select("row.*")

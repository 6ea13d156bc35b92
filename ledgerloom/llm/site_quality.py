"""Document quality from the text itself and from the company it keeps.

A logistic classifier on the shape of a text gives each document its own evidence. Sites, and the
sections of a site, get a posterior mean by empirical Bayes: the average evidence of their documents,
shrunk towards the level above by as much as the spread between groups leaves open. A section with
few documents thus says what its site says, and a site with few documents what the corpus says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text_arrays import slices, text_bytes, words
from ledgerloom.llm.toxic_spans import held_out
from ledgerloom.session import stage_table

#: Labelled documents that the classifier learns from at most.
MAX_TRAINING = 8_000
N_FEATURES = 10


def text_shape(texts: pa.Array) -> np.ndarray:
    """(texts, 10) numbers: size, word length, variety, repetition, capitals, digits, signs and lines."""
    data, at = text_bytes(texts)
    n = len(at) - 1
    found = words(data, at)
    size, count = np.diff(at), np.bincount(found.row, minlength=n)
    per_byte = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][at]) / np.maximum(size, 1)
    per_word = lambda total: total / np.maximum(count, 1)
    different = np.unique((found.row.astype(np.uint64) << np.uint64(44)) | (found.hash >> np.uint64(20)))
    same = np.r_[False, (found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])] if len(found.row) else np.zeros(0)
    return np.stack(
        [
            np.log1p(count),
            per_word(np.bincount(found.row, weights=found.end - found.start, minlength=n)) / 10,
            per_word(np.bincount((different >> np.uint64(44)).astype(np.int64), minlength=n)),
            per_word(np.bincount(found.row, weights=same, minlength=n)),
            per_byte((data >= 65) & (data <= 90)),
            per_byte((data >= 48) & (data <= 57)),
            per_byte((data == 33) | (data == 63)),
            per_byte((data > 32) & (data < 48) & (data != 44) & (data != 46)),
            per_byte((data > 90) & (data < 97) | (data > 122) & (data < 128)),
            per_byte(data == 10),
        ],
        axis=1,
    )


def _design(shape: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((shape - centre) / scale, -8, 8)
    return np.c_[np.ones(len(z)), z, z**2]


def fit(shape: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights of a ridge logistic regression; without examples every text scores 0.5."""
    if not len(good):
        return np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES + 1)
    centre, scale = shape.mean(0), shape.std(0) + 1e-6
    x, w = _design(shape, centre, scale), np.zeros(2 * N_FEATURES + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (good - p) - w)
    return centre, scale, w


def text_evidence(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` (id, site, section, text) with ``evidence``, a probability, in place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, scale, weights = model
        for part in slices(batches, "text"):
            odds = _design(text_shape(part["text"]), centre, scale) @ weights
            evidence = 1 / (1 + np.exp(-np.clip(odds, -12, 12)))
            yield pa.RecordBatch.from_arrays([part["id"], part["site"], part["section"], pa.array(evidence)], ["id", "site", "section", "evidence"])

    return docs.select("id", "site", "section", "text").mapInArrow(run, "id long, site string, section string, evidence double")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrink(groups: DataFrame) -> DataFrame:
    """``groups`` (n, total, prior) with ``posterior``, the mean of each group shrunk towards its prior.

    The prior counts as many documents as the spread between the groups implies: few if groups
    differ more than their sizes explain, a great many if they do not.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    spread = F.sum(F.col("n") * (F.pow(F.col("total") / F.col("n") - F.col("prior"), 2) - noise / F.col("n"))) / F.sum("n")
    between, within = groups.agg(spread, F.sum(F.col("n") * noise) / F.sum("n")).first()
    strength = 1e6 if between is None or between <= within * 1e-6 else max(1.0, within / between - 1)
    return groups.withColumn("posterior", (F.col("total") + F.lit(strength) * F.col("prior")) / (F.col("n") + F.lit(strength)))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """(site, section, posterior, corpus_mean) from ``scored`` (site, section, evidence); null is a group too."""
    sections = stage_table(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")), "sections")
    mean = sections.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = 0.5 if mean is None else mean
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("prior", F.lit(mean))
    sites = shrink(sites).select(F.col("site").alias("of"), F.col("posterior").alias("prior"))
    sections = shrink(sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of"))
    return sections.select("site", "section", "posterior", F.lit(mean).alias("corpus_mean"))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, evidence, site_posterior, score, keep) for every row of ``docs`` (id, site, section, text).

    ``labels`` (id, quality) marks some documents 1 or 0. ``score`` adds to the log odds of the text
    how far the log odds of its section lie from those of the corpus; ``keep`` is true from 0.5 on.
    Null and empty texts are scored like other very short ones.
    """
    known = labels.where("quality IS NOT NULL").orderBy(F.xxhash64("id", F.lit(11))).limit(MAX_TRAINING)
    shapes = docs.join(F.broadcast(known), "id").mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays([pa.array(list(text_shape(part["text"]))), part["quality"].cast(pa.int32())], ["shape", "quality"])
            for part in slices(batches, "text")
        ),
        "shape array<double>, quality int",
    )
    rows = shapes.toArrow()
    shape = np.array(rows["shape"].to_pylist(), float).reshape(-1, N_FEATURES)
    scored = stage_table(text_evidence(docs, fit(shape, rows["quality"].to_numpy())), "evidence")
    groups = stage_table(site_posteriors(scored), "posteriors").withColumnsRenamed({"site": "of", "section": "part"})
    joined = scored.join(groups, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")))
    bounded = lambda name: F.least(F.greatest(F.col(name), F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = _log_odds(bounded("evidence")) + _log_odds(bounded("posterior")) - _log_odds(bounded("corpus_mean"))
    score = 1 / (1 + F.exp(-odds))
    return joined.select("id", "evidence", F.col("posterior").alias("site_posterior"), score.alias("score"), (score >= 0.5).alias("keep"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, its language the section. A fifth of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("site"), F.col("lang").alias("section"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()).select(F.col("doc_id").alias("id"), "quality")
    return quality(docs, labels).withColumnRenamed("id", "doc_id")

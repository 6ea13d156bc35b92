"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight (Efraimidis and Spirakis), so
good documents tend to come first. A source whose target exceeds its size is taken in complete
epochs first; the rest of its target is filled in key order. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
#: Key ranges per source; only the range in which a target runs out is sorted row by row.
KEY_RANGES = 4096
#: Quality weight of documents labelled good, labelled bad, and not labelled.
GOOD, BAD, UNKNOWN = 1.0, 0.25, 0.5


def word_count(text: Column) -> Column:
    """Runs of characters other than the space and the five ASCII line and tab controls; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share the total size by
    them. No target exceeds ``max_epochs`` times its source; what is cut off goes to the other
    sources by weight. Sorted by how soon a source is full, the level at which the others share
    is the first one that leaves the next source below its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(max_epochs)
    rows = sizes.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = (
        rows.withColumn("place", F.row_number().over(order))
        .withColumn("before", F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("before")) / F.col("open"))
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(limit.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, seed: int = 17, by: str = "id") -> DataFrame:
    """How many words of each document the mix takes: (id, source, size, source_size, target, taken).

    ``docs`` has id, source, size and quality, a positive weight (null or not positive counts as
    very small). ``taken`` counts complete epochs and the share in the last, partial epoch; the
    document on which a target runs out is taken in part, so each source meets its target to the
    word. Empty documents take 0. The keys depend on the column ``by`` and the seed alone, so reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(by, F.lit(seed)), 11).cast("double") + 0.5) * F.lit(2.0**-53)
    quality = F.greatest(F.coalesce(F.col("quality").cast("double"), F.lit(0.0)), F.lit(1e-6))
    keyed = docs.withColumn("key", -F.log(uniform) / quality)
    keyed = keyed.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))
    keyed = stage_table(keyed.select("id", "source", "size", "key", "range"), "mix")

    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = (
        ranges.withColumn("upto", upto)
        .withColumnRenamed("source", "s")
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .where(F.col("upto") > F.col("rest"))
        .groupBy("s")
        .agg(F.min(F.struct("range", (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))).alias("last"))
    )
    plan = targets.join(last, F.col("s").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "epochs", F.col("last.range").alias("last_range"), "last.left"
    )
    plan = stage_table(plan, "mix-plan")
    rows = keyed.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
    on_edge = F.col("range") == F.col("last_range")
    order = Window.partitionBy("source", "range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    edge = rows.where(on_edge).withColumn("earlier", F.coalesce(F.sum("size").over(order), F.lit(0)))
    edge = edge.withColumn("part", F.least(F.col("size"), F.greatest(F.lit(0), F.col("left") - F.col("earlier")))).drop("earlier")
    others = rows.where(~F.coalesce(on_edge, F.lit(False)))
    others = others.withColumn("part", F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0))
    return edge.unionByName(others).select(
        "id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken")
    )


def _weighed(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    quality = labels.groupBy("doc_id").agg(F.max("quality").alias("label"))
    sized = docs.select(F.col(id_col).alias("id"), "doc_id", F.coalesce("doc_id", id_col).alias("drawn_by"), "source", word_count(F.col("text")).alias("size"))
    weight = F.when(F.col("label") == 1, GOOD).when(F.col("label") == 0, BAD).otherwise(UNKNOWN)
    return sized.join(quality, "doc_id", "left").select("id", "drawn_by", "source", "size", weight.alias("quality"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with the size and target of its source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(_weighed(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus itself: ``docs`` repeated for each epoch, the last copy cut where a target ends.

    Other columns are passed on, and ``n_chars`` is brought up to date. Documents without words
    weigh nothing and stay once. ``id_col`` must be unique.
    """
    mixed = mix_sources(_weighed(docs, labels, id_col), by="drawn_by").select("id", "size", "taken")
    full = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1)
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), full.cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    text = F.col("row")["text"]
    chunks = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.when(F.col("words") > 0, F.array_join(F.slice(chunks, F.lit(1), F.greatest("words", F.lit(1))), "")).otherwise(text)
    rows = docs.select(F.col(id_col).alias("key"), F.struct("*").alias("row"))  # whatever other columns are called
    out = rows.join(mixed, F.col("key").eqNullSafe(F.col("id"))).withColumn("words", F.explode(copies)).withColumn("cut", cut)
    changed = {"text": F.col("cut")}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("words") > 0, F.length("cut")).otherwise(F.col("row")["n_chars"])
        changed["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return out.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])

"""Export files as a stream: ingest, running totals, weekly windows and line deduplication.

The source is a folder where export lines land as Parquet files (file_name, line_no, value),
each export file whole inside one landed file. Parsing, rejects and unnesting are the batch
load's narrow steps applied per micro-batch. Every query keeps its progress in its own
checkpoint folder, so a restart resumes where it stopped:

* ingest writes order lines and quarantined lines through file sinks, whose commit log makes
  each micro-batch land exactly once;
* stateful queries (region totals, weekly windows, first occurrence of a line) keep their
  aggregation state in the checkpoint and emit changed rows each micro-batch; every emission
  is written under its batch id, and the final state is each key's row of the highest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import week_start
from ledgerloom.plans.load import accepted_lines, check_lines, unnest_accepted
from ledgerloom.schema import EXPORT_LINES_SCHEMA
from ledgerloom.session import shuffle_partitions
from ledgerloom.sources.exports import classify_lines, scan_packed_tsv

SUM_TYPE = "decimal(38,2)"


#: Landed bytes that a micro-batch takes unless it is told a number of files.
BATCH_BYTES = 1 << 30


def read_export_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed export lines as a stream, with ``files_per_trigger`` landed files or ``BATCH_BYTES`` per micro-batch.

    Every micro-batch has a fixed cost (planning, commits, one state store per shuffle partition), so a
    backlog of many small files is worked off by size.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(EXPORT_LINES_SCHEMA).option(*limit).parquet(landing_dir)


def order_line_stream(lines: DataFrame, *fields: str) -> DataFrame:
    """Accepted order lines: file_name, line_no, position, Name, Region and the list ``fields`` named.

    Lists that are not named are checked but never split.
    """
    items = unnest_accepted(accepted_lines(check_lines(scan_packed_tsv(lines))), fields)
    return items.select("file_name", "line_no", "position", F.col("name_key").alias("Name"), "Region", *fields)


def reject_stream(lines: DataFrame) -> DataFrame:
    return check_lines(scan_packed_tsv(lines)).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def _run_available(query_writer, checkpoint: str):
    """Start a query that processes everything available now, then wait for it to finish."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _run_with_few_keys(totals: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run a query whose state is a few rows (regions, weeks), with one state store a core at most.

    Every store is opened and committed in every micro-batch, however little it holds. A query takes its
    settings when it starts, and a restart keeps the number of stores that its checkpoint has.
    """
    spark = totals.sparkSession
    stores = shuffle_partitions(spark)
    writer = totals.writeStream.outputMode("update").foreachBatch(_emit_by_batch(out_dir))
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    spark.conf.set("spark.sql.shuffle.partitions", str(min(stores, spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", str(stores))
    query.awaitTermination()


def ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
    """Append order lines to ``out_dir/order_lines`` and rejects to ``out_dir/quarantine``, exactly once."""
    lines = read_export_stream(spark, landing_dir, files_per_trigger)
    items = order_line_stream(lines, "ProductName", "ProductUnitPrice", "OrderDate", "QuantityOrdered").drop("Region")
    _run_available(items.writeStream.format("parquet").option("path", f"{out_dir}/order_lines"), f"{checkpoint_dir}/order_lines")
    rejects = reject_stream(read_export_stream(spark, landing_dir, files_per_trigger))
    _run_available(rejects.writeStream.format("parquet").option("path", f"{out_dir}/quarantine"), f"{checkpoint_dir}/quarantine")


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order-line table written by ``ingest`` (only committed files are read)."""
    return spark.read.parquet(f"{out_dir}/order_lines")


def _emit_by_batch(out_dir: str):
    """foreachBatch writer: each micro-batch's emitted rows under a folder of their own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.parquet(f"{out_dir}/emitted/batch-{batch_id:012d}-{uuid.uuid4().hex}")

    return write


def latest_state(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Each key's row from the highest micro-batch that emitted it (a replayed batch emits the same rows)."""
    emitted = spark.read.parquet(f"{out_dir}/emitted/*")
    best = emitted.groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    return emitted.join(best, [*keys, "_batch"]).dropDuplicates(keys).drop("_batch")


def region_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
    """Running order lines and exact sales per Region text, each line at its own written price."""
    items = order_line_stream(read_export_stream(spark, landing_dir, files_per_trigger), "ProductUnitPrice", "QuantityOrdered")
    totals = items.groupBy("Region").agg(
        F.count("*").alias("order_lines"), F.sum(F.col("ProductUnitPrice") * F.col("QuantityOrdered")).cast(SUM_TYPE).alias("total")
    )
    _run_with_few_keys(totals, out_dir, checkpoint_dir)


def dated_amounts(lines: DataFrame, period_starts: DataFrame, late_days: int) -> DataFrame:
    """Week, amount (null if late) and lateness of every order line of files with a period start.

    Lines meet the period starts while they are packed, so a join that moves them moves no single order lines.
    """
    accepted = accepted_lines(check_lines(scan_packed_tsv(lines))).join(period_starts, "file_name")
    items = unnest_accepted(accepted, ["ProductUnitPrice", "OrderDate", "QuantityOrdered"], keep=["period_start"])
    late = F.col("OrderDate") < F.date_sub(F.col("period_start"), late_days)
    return items.select(
        F.to_timestamp(week_start(F.col("OrderDate"))).alias("week_ts"),
        F.when(~late, F.col("ProductUnitPrice") * F.col("QuantityOrdered")).alias("_amount"),
        late.alias("_late"),
    )


def weekly_revenue(
    spark: SparkSession,
    landing_dir: str,
    period_starts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    late_days: int = 28,
    files_per_trigger: int | None = None,
    state_retention: str | None = None,
) -> None:
    """Monday-to-Sunday sales windows by OrderDate; lines dated over ``late_days`` before their
    file's period start are dropped and counted in their week's ``late_dropped``.

    ``period_starts`` (file_name, period_start) is a static table joined to the stream; files
    without an entry are held out. Lateness is judged per file, as stated, so results do not
    depend on arrival order. ``state_retention`` (for example "90 days") sets a watermark on
    the week, letting Spark discard week state that far behind the newest week seen; leave it
    unset when files of very different periods can arrive in any order, since rows for a
    discarded week would then be lost.
    """
    tagged = dated_amounts(read_export_stream(spark, landing_dir, files_per_trigger), period_starts, late_days)
    if state_retention:
        tagged = tagged.withWatermark("week_ts", state_retention)
    weekly = tagged.groupBy("week_ts").agg(
        F.count_if(~F.col("_late")).alias("order_lines"),
        F.sum("_amount").cast(SUM_TYPE).alias("total"),
        F.count_if(F.col("_late")).alias("late_dropped"),
    )
    _run_with_few_keys(weekly, out_dir, checkpoint_dir)


def weekly_result(spark: SparkSession, out_dir: str) -> DataFrame:
    state = latest_state(spark, out_dir, ["week_ts"])
    return state.where(F.col("order_lines") > 0).select(
        F.to_date("week_ts").alias("week_start"), "order_lines", F.coalesce("total", F.lit(0).cast(SUM_TYPE)).alias("total"), "late_dropped"
    ).orderBy("week_start")


def first_occurrences(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
    """Per distinct data-line text, the earliest (file_name, line_no) seen, kept in streaming state.

    Arrival is in ascending (file_name, line_no), so the first arrival is the smallest location;
    the state keys on a 256-bit digest of the text rather than the text, which can be megabytes.
    """
    lines = classify_lines(read_export_stream(spark, landing_dir, files_per_trigger))
    data = lines.where(~F.col("is_header") & ~F.col("is_blank"))
    firsts = data.groupBy(F.sha2(F.col("text"), 256).alias("digest")).agg(F.min(F.struct("file_name", "line_no")).alias("first"))
    _run_available(firsts.writeStream.outputMode("update").foreachBatch(_emit_by_batch(out_dir)), checkpoint_dir)


def kept_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    state = latest_state(spark, out_dir, ["digest"])
    return state.select(F.col("first.file_name").alias("file_name"), F.col("first.line_no").alias("line_no")).orderBy("file_name", "line_no")

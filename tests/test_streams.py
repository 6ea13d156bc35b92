"""Export streams take a backlog of small files in few micro-batches, with the results of many."""

import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.schema import EXPORT_LINES_SCHEMA
from ledgerloom.streaming import exports as streams

FILES = [f"w{i}.tsv" for i in range(5)]


@pytest.fixture
def landing(spark, scratch):
    """Five export files made up for the test, each landed as a file of its own; all repeat one line."""

    def line(customer, price):
        return "\t".join([customer, "1 Elm", "Riga", "Latvia", "North", "Tea", "Drinks", "Hot", price, "2", "20240102"])

    for i, name in enumerate(FILES):
        rows = [(name, 1, "header"), (name, 2, line("Ana Berg", "1.50")), (name, 3, line(f"Guest {i}", "2.00"))]
        spark.createDataFrame(rows, EXPORT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    return f"{scratch}/landing"


def batches(out):
    return len(glob.glob(f"{out}/emitted/batch-*"))


def test_first_occurrences_take_a_backlog_at_once(spark, scratch, landing):
    streams.first_occurrences(spark, landing, f"{scratch}/all", f"{scratch}/all-progress")
    streams.first_occurrences(spark, landing, f"{scratch}/each", f"{scratch}/each-progress", files_per_trigger=1)
    assert (batches(f"{scratch}/all"), batches(f"{scratch}/each")) == (1, 5)
    kept = [tuple(r) for r in streams.kept_lines(spark, f"{scratch}/all").collect()]
    assert kept == [("w0.tsv", 2)] + [(name, 3) for name in FILES]
    assert kept == [tuple(r) for r in streams.kept_lines(spark, f"{scratch}/each").collect()]


def test_region_totals_take_a_backlog_at_once(spark, scratch, landing):
    streams.region_totals(spark, landing, f"{scratch}/out", f"{scratch}/progress")
    assert batches(f"{scratch}/out") == 1
    assert [tuple(r) for r in streams.latest_state(spark, f"{scratch}/out", ["Region"]).collect()] == [("North", 10, Decimal("35.00"))]


def test_weekly_revenue_takes_a_backlog_at_once(spark, scratch, landing):
    starts = spark.createDataFrame([(name,) for name in FILES], "file_name string").withColumn("period_start", F.lit("2024-01-01").cast("date"))
    streams.weekly_revenue(spark, landing, starts, f"{scratch}/out", f"{scratch}/progress")
    assert batches(f"{scratch}/out") == 1
    weeks = [(str(r.week_start), r.order_lines, r.total, r.late_dropped) for r in streams.weekly_result(spark, f"{scratch}/out").collect()]
    assert weeks == [("2024-01-01", 10, Decimal("35.00"), 0)]


def test_ingest_takes_a_backlog_at_once(spark, scratch, landing):
    streams.ingest(spark, landing, f"{scratch}/out", f"{scratch}/progress")
    assert len(glob.glob(f"{scratch}/progress/order_lines/commits/[0-9]*")) == 1
    assert streams.ingested(spark, f"{scratch}/out").count() == 10


def test_totals_of_few_keys_open_few_state_stores(spark, scratch, landing):
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * cores))
    try:
        streams.region_totals(spark, landing, f"{scratch}/out", f"{scratch}/progress")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(2 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(glob.glob(f"{scratch}/progress/state/0/[0-9]*")) == cores


def test_streams_split_only_the_lists_they_read(spark, landing):
    lines = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(landing)
    rows = streams.order_line_stream(lines, "QuantityOrdered")
    assert rows.columns == ["file_name", "line_no", "position", "Name", "Region", "QuantityOrdered"]
    assert [r.QuantityOrdered for r in rows.collect()] == [2] * 10


def test_period_starts_meet_packed_lines(spark, landing):
    lines = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(landing)
    starts = spark.createDataFrame([("w0.tsv",), ("w1.tsv",)], "file_name string").withColumn("period_start", F.lit("2024-02-15").cast("date"))
    dated = streams.dated_amounts(lines, starts, 28)
    optimized = dated._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("posexplode") < optimized.index("Join Inner")  # a plan lists its last step first
    assert [(str(r.week_ts)[:10], r._amount, r._late) for r in dated.collect()] == [("2024-01-01", None, True)] * 4


def test_weekly_windows_open_few_state_stores(spark, scratch, landing):
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    starts = spark.createDataFrame([(name,) for name in FILES], "file_name string").withColumn("period_start", F.lit("2024-01-01").cast("date"))
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * cores))
    try:
        streams.weekly_revenue(spark, landing, starts, f"{scratch}/out", f"{scratch}/progress")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(glob.glob(f"{scratch}/progress/state/0/[0-9]*")) == cores

"""Whole-field checks of packed lists agree with the checks of single elements, and lines keep their reasons."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from ledgerloom.functions import validate as V
from ledgerloom.plans.load import LINE_FIELDS, ExportLoad
from ledgerloom.schema import EXPORT_LINES_SCHEMA
from ledgerloom.sources.exports import TASKS_PER_CORE, read_export_lines


def test_dates_are_checked_as_calendar_days(spark):
    days = {f"{y:04}{m:02}{d:02}" for y in (0, 1, 4, 100, 1900, 2000, 2023, 2024, 9999) for m in range(14) for d in range(33)}
    real = {(date(y, 1, 1) + timedelta(n)).strftime("%Y%m%d").zfill(8) for y in (1, 4, 100, 1900, 2000, 2023, 2024) for n in range(365 + (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)))}
    real |= {(date(9999, 12, 31) - timedelta(n)).strftime("%Y%m%d") for n in range(365)}
    odd = ["", "2024010", "202401011", "2024-1-1", " 20240101", "20240101\n", "２０２４０１０１"]
    rows = spark.createDataFrame([(t,) for t in sorted(days) + odd], "t string")
    checked = rows.select("t", V.valid_date(F.col("t")).alias("one"), V.list_all_valid_dates(F.concat(F.lit("20240229;"), "t", F.lit(";20231231"))).alias("all"))
    for row in checked.collect():
        assert (row.one, row["all"]) == (row.t in real, row.t in real), row.t


def test_numbers_are_checked_alike_alone_and_in_a_list(spark):
    texts = ["", "0", "123456789", "1234567890", "12345678901", "1.5", "1.", ".5", "1.2.3", "-1", "1 ", "1\n", "a", "1234567890.123"]
    one = spark.createDataFrame([(t,) for t in texts], "t string")
    packed = F.concat(F.lit("7;"), "t", F.lit(";8"))
    for element, field in ((V.valid_quantity, V.list_all_valid_quantities), (V.valid_price, V.list_all_valid_prices)):
        assert one.where(element(F.col("t")) != field(F.col("t"))).count() == 0
        assert one.where(element(F.col("t")) != field(packed)).count() == 0


def test_line_fields_are_stored_once_per_line(spark):
    line = "\t".join(["Ana Berg", "1 Elm", "Riga", "Latvia", "North", "Tea;Rye", "Drinks;Food", "Hot;Dry", "1;2", "1;2", "20240102;20240103"])
    lines = spark.createDataFrame([("a.tsv", 1, "header"), ("a.tsv", 2, line)], EXPORT_LINES_SCHEMA)
    for repeated in (False, True):
        stored = ExportLoad(lines, repeat_fields=repeated).staged.orderBy("position").select("name_key", *[c for c in LINE_FIELDS if c != "name_key"]).collect()
        assert [r.name_key for r in stored] == ["Ana Berg"] * 2
        assert stored[0].City == "Riga" and (stored[1] == stored[0] if repeated else set(stored[1][1:]) == {None})


def test_very_long_lists_are_checked(spark):
    """A million made-up elements, the last one good or bad."""
    many = spark.createDataFrame([("20240229", "1.5", "7", True), ("20230229", "1.", "x", False)], "d string, p string, q string, good boolean")
    fields = [F.concat(F.repeat(F.lit(e), 1_000_000), c) for e, c in (("20240102;", "d"), ("1.25;", "p"), ("3;", "q"))]
    checks = [V.list_all_valid_dates(fields[0]), V.list_all_valid_prices(fields[1]), V.list_all_valid_quantities(fields[2])]
    for row in many.select("good", F.array(*checks).alias("found")).collect():
        assert row.found == [row.good] * 3


def test_lines_of_few_files_are_spread_over_the_cores(spark, scratch):
    lines = spark.createDataFrame([("a.tsv", n, "x") for n in range(500)], EXPORT_LINES_SCHEMA)
    lines.coalesce(1).write.parquet(f"{scratch}/lines")
    before = spark.conf.get("spark.ledgerloom.spreadLines")
    spark.conf.set("spark.ledgerloom.spreadLines", "0")
    try:
        read = read_export_lines(spark, f"{scratch}/lines")
        assert read.rdd.getNumPartitions() == TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        assert sorted(r.line_no for r in read.collect()) == list(range(500))
    finally:
        spark.conf.set("spark.ledgerloom.spreadLines", before)

"""Jobs that read little: order lines are numbered where they lie, and lists stay packed until needed."""

import re

from pyspark.sql import functions as F

from fixtures import AL, HEADER, MEI, ZOE, export_lines
from ledgerloom import jobs
from ledgerloom.operators.reshape import unnest_linked_lists
from ledgerloom.plans import quality, reports
from ledgerloom.plans.load import ExportLoad, unnest_accepted

FILES = {"w2.tsv": [HEADER, AL, ZOE], "w1.tsv": [HEADER, ZOE, "", MEI, ZOE.replace("1;30;1", "1;x;1")]}


def plan(frame):
    return frame._jdf.queryExecution().toString()


def test_order_lines_are_numbered_without_a_join_on_their_line(spark):
    load = ExportLoad(export_lines(spark, FILES), num_buckets=3, in_order=True)
    rows = sorted((r.OrderID, r.file_name, r.line_no, r.position) for r in load.numbered.collect())
    assert [r[0] for r in rows] == list(range(1, 10)) and [r[1:] for r in rows] == sorted(r[1:] for r in rows)
    physical = plan(load.fact_order_detail).split("== Physical Plan ==")[1]
    assert "Join" in physical and not re.search(r"Join.*(file_name|line_no)", physical)


def test_the_first_order_lines_are_those_of_the_whole_table(spark):
    lines = export_lines(spark, FILES)
    whole = sorted(tuple(r) for r in ExportLoad(lines).fact_order_detail.collect())
    for n in (1, 4, 5, 100):
        first = ExportLoad(lines, packed=True).first_order_details(n)
        assert sorted(tuple(r) for r in first.collect()) == whole[:n]


def test_a_report_on_one_customer_filters_before_it_unnests(spark):
    lines = export_lines(spark, FILES)
    packed = reports.customer_order_lines(ExportLoad(lines, packed=True), "Al Poe")
    assert [tuple(r) for r in packed.collect()] == [tuple(r) for r in reports.customer_order_lines(ExportLoad(lines), "Al Poe").collect()]
    assert re.search(r"PushedFilters: \[.*EqualTo\(name_key,Al Poe\)", plan(packed))


def test_lists_are_split_once(spark):
    lines = export_lines(spark, FILES)
    physical = plan(unnest_accepted(ExportLoad(lines).accepted_raw)).split("== Physical Plan ==")[1]
    assert physical.count("arrays_zip(") == 1
    short = spark.createDataFrame([(1, ["a", "b"], ["x"]), (2, [], []), (3, None, ["x"])], "id int, one array<string>, two array<string>")
    rows = unnest_linked_lists(short, {"one": F.col("one"), "two": F.col("two")}, ["id"])
    assert [tuple(r) for r in rows.collect()] == [(1, 1, "a", "x")]


def test_reports_keep_the_lists_packed(spark, scratch):
    export_lines(spark, FILES).write.parquet(f"{scratch}/export_lines.parquet")
    load = jobs.load_exports(spark, scratch)
    assert all("packed-lines" in file for file in load.order_lines(["ProductName"]).inputFiles())
    whole = ExportLoad(export_lines(spark, FILES))
    assert sorted(map(tuple, load.sales_lines.collect())) == sorted(map(tuple, whole.sales_lines.collect()))


def test_products_and_categories_are_found_in_one_pass(spark):
    load = ExportLoad(export_lines(spark, FILES))
    assert set(load.product_rows.inputFiles()) == set(load.category_rows.inputFiles())
    assert load.product_rows.count() == load.product_rows.distinct().count()


def test_the_last_order_date_is_read_from_packed_lists(spark):
    """Dates made up for the test; the last one of the first line has no partner in the other lists."""
    line = "\t".join(["Ana Berg", "1 Elm", "Riga", "Latvia", "North", "Tea;Rye", "Drinks;Food", "Hot;Dry", "1;2", "1;2", "20240102;20231231;20250101"])
    lines = export_lines(spark, {"a.tsv": [HEADER, line]})
    for packed in (True, False):
        assert str(ExportLoad(lines, packed=packed).last_order_date) == "2024-01-02"
    assert ExportLoad(export_lines(spark, {"a.tsv": [HEADER]}), packed=True).last_order_date is None


def test_a_file_profile_unnests_no_line(spark):
    line = "\t".join(["Ana Berg", "1 Elm", "Riga", "Latvia", "North", "Tea;Rye", "Drinks;Food", "Hot;Dry", "1;2", "1;2", "20240102;20231231;20250101"])
    profile = quality.export_file_profile(ExportLoad(export_lines(spark, {"a.tsv": [HEADER, line, "", "short"], "b.tsv": [HEADER]})))
    assert "posexplode" not in plan(profile) and "order-lines" not in plan(profile)
    rows = [tuple(map(str, r)) for r in profile.collect()]
    assert rows == [
        ("a.tsv", "4", "2", "1", "1", "2", "2023-12-31", "2024-01-02", "False"),
        ("b.tsv", "1", "0", "0", "0", "0", "None", "None", "False"),
    ]


def test_sql_runs_over_the_published_tables(spark, scratch):
    export_lines(spark, {"w1.tsv": [HEADER, ZOE, AL, MEI]}).write.parquet(f"{scratch}/in/export_lines.parquet")
    regions = jobs.sql_over_tables(spark, f"{scratch}/in", store_dir=f"{scratch}/store").collect()
    assert [(r.Region, float(r.Total), r.order_lines) for r in regions] == [("West", 82.5, 5), ("North", 20.5, 1)]
    counted = jobs.sql_over_tables(spark, f"{scratch}/in", "SELECT count(*) AS n FROM Product WHERE ProductName = 'Tea'", f"{scratch}/store")
    assert counted.first().n == 1

"""Strict load and price audit on made-up files and a made-up catalog."""

from datetime import date
from decimal import Decimal as D

from fixtures import AL, HEADER, MEI, ZOE, export_lines
from ledgerloom.plans.catalog_checks import list_price_audit, strict_load
from ledgerloom.plans.load import ExportLoad
from ledgerloom.schema import PRODUCT_CATALOG_SCHEMA

CATALOG = [
    (1, "Tea", D("2.50"), "Drinks", "Hot, cold", date(2020, 1, 1), date(2020, 3, 31)),
    (2, "Tea", D("3.00"), "Drinks", "Hot, cold", date(2020, 4, 1), None),
    (3, "Rye", D("2.00"), "Bread", "Loaves", date(2020, 1, 20), None),
]


def test_a_file_with_an_unknown_product_is_refused_whole(spark, scratch):
    lines = export_lines(spark, {"a.tsv": [HEADER, ZOE, MEI], "b.tsv": [HEADER, AL, ZOE], "c.tsv": [HEADER]})
    rows = strict_load(ExportLoad(lines), spark.createDataFrame(CATALOG, PRODUCT_CATALOG_SCHEMA), f"{scratch}/s").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a.tsv", "loaded", 4, 0, D("86.00")),  # 1 and 1 Tea at 3.00, 30 and 10 Rye at 2.00
        ("b.tsv", "refused", 5, 1, None),
        ("c.tsv", "loaded", 0, 0, D("0.00")),
    ]
    assert {r.file_name for r in spark.read.parquet(f"{scratch}/s/order_lines").collect()} == {"a.tsv"}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/s/unknown_lines").collect()] == [("b.tsv", 2, 1, "Jam")]


def test_prices_are_held_against_the_row_in_force(spark):
    lines = export_lines(spark, {"a.tsv": [HEADER, ZOE, MEI, AL]})
    rows = list_price_audit(ExportLoad(lines), spark.createDataFrame(CATALOG, PRODUCT_CATALOG_SCHEMA)).collect()
    assert {tuple(r) for r in rows} == {
        ("Rye", D("2.05"), D("2.00"), "over", 1, 30, D("1.50")),
        ("Rye", D("2.05"), None, "unlisted", 1, 10, None),
        ("Jam", D("4.25"), None, "unknown", 1, 2, None),
        ("Tea", D("2.50"), D("3.00"), "under", 1, 3, D("-1.50")),
    }

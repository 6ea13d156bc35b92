"""The normalizing load and the reports on a hand-made export file with known answers."""

import pytest
from pyspark.sql import functions as F

from fixtures import AL, HEADER, MEI, SMALL_FILE, ZOE, export_lines
from ledgerloom.plans import reports
from ledgerloom.plans.load import ExportLoad


@pytest.fixture(scope="module")
def load(spark):
    return ExportLoad(export_lines(spark, {"exports/a.tsv": SMALL_FILE}))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(load):
    assert rows(load.dim_region.orderBy("RegionID")) == [(1, "North"), (2, "West")]
    assert rows(load.dim_country.orderBy("CountryID")) == [(1, "Belgium", 2), (2, "Netherlands", 2), (3, "Norway", 1)]
    customers = rows(load.dim_customer.orderBy("CustomerID").select("CustomerID", "FirstName", "LastName"))
    assert customers == [(1, "Al", "Poe"), (2, "Mei", "Lin"), (3, "Zoe", "van Dam")]
    assert rows(load.dim_product_category.orderBy("ProductCategoryID").select("ProductCategoryID", "ProductCategory")) == [
        (1, "Bread"),
        (2, "Drinks"),
        (3, "Spreads"),
    ]
    assert rows(load.dim_product.orderBy("ProductID").select("ProductID", "ProductName")) == [(1, "Jam"), (2, "Rye"), (3, "Tea")]


def test_fact_in_arrival_order(load):
    fact = rows(load.fact_order_detail.orderBy("OrderID").select("OrderID", "CustomerID", "ProductID"))
    assert fact == [(1, 3, 3), (2, 3, 2), (3, 3, 3), (4, 1, 1), (5, 1, 3), (6, 2, 2)]


def test_reports(load):
    assert rows(reports.sales_by_customer(load)) == [("Zoe van Dam", 66.5), ("Mei Lin", 20.5), ("Al Poe", 16.0)]
    assert rows(reports.sales_by_region(load)) == [("West", 82.5), ("North", 20.5)]
    assert rows(reports.sales_by_country(load)) == [("Netherlands", 67.0), ("Norway", 21.0), ("Belgium", 16.0)]
    assert rows(reports.top_country_per_region(load)) == [("North", "Norway", 21.0, 1), ("West", "Netherlands", 67.0, 1)]
    assert rows(reports.customer_quarterly_sales(load)) == [
        ("Q4", 2019, 1, 9.0),
        ("Q1", 2020, 2, 21.0),
        ("Q1", 2020, 3, 67.0),
        ("Q2", 2020, 1, 8.0),
    ]
    # Each line is rounded before summing: 2.05 x 30 = 61.5 gives 62, so January is 83, not 82.
    assert rows(reports.monthly_sales_rank(load)) == [("January", 83.0, 1), ("December", 9.0, 2), ("April", 8.0, 3), ("March", 6.0, 4)]
    gaps = rows(reports.max_days_without_order(load).select("CustomerID", "MaxDaysWithoutOrder", "PreviousOrderDate"))
    assert [(c, g) for c, g, _ in gaps] == [(1, 92.0), (3, 30.0), (2, None)]
    assert gaps[2][2] is None


def test_customer_reports_by_name(load):
    lines = rows(reports.customer_order_lines(load, "Zoe van Dam").select("ProductName", "QuantityOrdered", "Total"))
    assert lines == [("Tea", 1, 2.5), ("Rye", 30, 61.5), ("Tea", 1, 2.5)]
    assert rows(reports.customer_total(load, "Al Poe")) == [("Al Poe", 16.0)]
    assert rows(reports.customer_total(load, "Nobody")) == []
    assert reports.customer_order_lines(load, "al poe").count() == 0


def test_dirty_lines(spark):
    """Carriage returns, blank lines, short lines, bad elements and unequal lists."""
    crlf = [line + "\r" for line in [HEADER, ZOE]]
    odd = [
        HEADER,
        "\t",  # blank: only a tab
        "   ",  # blank: only spaces
        AL.rsplit("\t", 1)[0],  # ten fields
        AL.replace("20191231", "20210230"),  # not a calendar date
        AL.replace("\t2;3\t", "\t2;3 \t"),  # quantity with a trailing space
        AL.replace("4.25;2.5", "4,25;2.5"),  # decimal comma
        MEI.replace("\tRye\t", "\tRye;Jam\t"),  # two names, one of everything else: keeps one line
        MEI + "\t",  # a stray trailing tab: twelve fields, accepted
        " Mei Lin \t3 Hill St\tOslo\tNorway\tNorth\tRye\tBread\tLoaves\t2.050\t10\t20200115",  # padded name
    ]
    load = ExportLoad(export_lines(spark, {"exports/b.tsv": crlf, "exports/c.tsv": odd}))
    rejects = dict(((r.line_no, r.reason) for r in load.rejects.where(F.col("file_name") == "exports/c.tsv").collect()))
    assert rejects == {4: "field_count", 5: "bad_date", 6: "bad_quantity", 7: "bad_price"}
    parsed = load.parsed
    assert parsed.count() == 1 + 7
    assert parsed.where(F.col("line_no") == 9).first()["field_count"] == 12
    assert parsed.where(F.col("file_name") == "exports/b.tsv").first()["OrderDate"].endswith("20200301")
    # Mei's three accepted lines resolve to one customer name and one product price (2.05 = 2.050).
    assert rows(load.map_customer.where(F.col("Name") == "Mei Lin").select("Name")) == [("Mei Lin",)]
    assert load.dim_product.where(F.col("ProductName") == "Rye").count() == 1
    assert load.fact_order_detail.count() == 3 + 3

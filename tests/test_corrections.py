"""Corrected deliveries against a plain model of the tables. Small files are made up for the tests."""

from collections import Counter
from decimal import Decimal

import pytest

from fixtures import AL, HEADER, MEI, ZOE, export_lines
from ledgerloom import jobs
from plain_sales import PlainSales, accepted_lines

BAD = ZOE.replace("1;30;1", "1;x;1")
# a is corrected before and after the exports end, b was corrected within them, and c never came before.
EXPORTS = {
    "a.tsv": [HEADER, ZOE, MEI, "  " + AL.replace("\t9 Elm", " \t9 Elm")],
    "b.tsv": [HEADER, AL, AL],
    "b_r2.tsv": [HEADER, AL.replace("9 Elm  Rd", "4 Oak St"), BAD],
    "d.tsv": [HEADER, MEI.replace("2.05", "2.5")],
}
CORRECTED = {
    "a_r2.tsv": [HEADER, ZOE.replace("1;30;1", "2;30;1"), MEI.replace("Norway\tNorth", "Norway\tEast"), BAD],
    "b_r2.tsv": [HEADER, AL.replace("Jam;Tea", "Fig;Tea"), AL],
    "c_r2.tsv": [HEADER, MEI],
}


def raw(frame):
    return [tuple(r) for r in frame.select("file_name", "line_no", "value").collect()]


def first_name(name):
    return name.replace("_r2.tsv", ".tsv") if name.endswith("_r2.tsv") else None


def by_file(rows):
    return {name: accepted_lines([r for r in rows if r[0] == name]) for name in sorted({r[0] for r in rows})}


@pytest.fixture(scope="module", params=["made up", "odd"])
def data(request, spark, data_root, tmp_path_factory):
    """A folder with exports and corrections, and both as accepted lines per file."""
    folder = f"{data_root}/odd"
    if request.param == "made up":
        folder = str(tmp_path_factory.mktemp("corrections"))
        export_lines(spark, EXPORTS).write.parquet(f"{folder}/export_lines.parquet")
        export_lines(spark, CORRECTED).write.parquet(f"{folder}/export_redeliveries.parquet")
    return folder, *(by_file(raw(spark.read.parquet(f"{folder}/{t}.parquet"))) for t in ("export_lines", "export_redeliveries"))


def test_differences_equal_two_full_loads(spark, data):
    folder, old, new = data
    expected = set()
    for name in {n for n in [*old, *new] if first_name(n)}:
        tables = []
        before = {n: lines for n, lines in old.items() if n != name}
        after = {n: lines for n, lines in before.items() if n != first_name(name)} | {name: new.get(name, old.get(name))}
        for files in (before, after):
            model = PlainSales()
            model.add([line for lines in files.values() for line in lines])
            tables.append(model.natural_rows())
        for table in tables[0]:
            removed, added = tables[0][table] - tables[1][table], tables[1][table] - tables[0][table]
            if removed or added:
                expected.add((name, table, removed.total(), added.total()))
    got = [tuple(r) for r in jobs.export_reload_diff(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_lost_values_are_those_that_lookups_changed(spark, data, scratch):
    folder, old, _ = data
    model, expected = PlainSales(), Counter()
    model.add([line for lines in old.values() for line in lines])
    customer, product, country, category = ({at: row for row, at in t.items()} for t in (model.customer, model.product, model.country, model.category))
    for at, (line, item) in model.source.items():
        customer_id, product_id = model.details[at][:2]
        first, last, address, city, _ = customer[customer_id]
        stored = [f"{first} {last}" if last else first, address, city, *country[model.customer_country[customer_id]], product[product_id][1], *category[model.product_category[product_id]]]
        fields = ["Name", "Address", "City", "Country", "Region", "ProductUnitPrice", "ProductCategory", "ProductCategoryDescription"]
        for field, a, b in zip(fields, [line["raw"], *line["place"], *item[1:4]], stored):
            if a != b:
                expected[field, str(a), str(b)] += 1
    got = {tuple(r)[:3]: r.order_lines for r in jobs.reconcile_load_with_source(spark, folder, scratch).collect()}
    assert got == expected

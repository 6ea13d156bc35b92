"""Loads that recover order lines and correct product names, against plain Python versions."""

import random
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from fixtures import HEADER, export_lines
from ledgerloom.jobs import catalog, load_exports
from ledgerloom.plans.load import ExportLoad
from ledgerloom.plans.name_correction import correct_product_names, edit_distance, similar_names
from ledgerloom.plans.recovery import RecoveredLoad, recover_order_lines
from plain_sales import accepted_lines


def packed(name, products, quantities, prices=None, days=None):
    """An export line with made-up values, some of them damaged for the test."""
    n = len(quantities.split(";"))
    lists = [products, ";".join("c" * n), ";".join("d" * n), prices or ";".join(["1.5"] * n), quantities, days or ";".join(["20200102"] * n)]
    return "\t".join([name, "1 Way", "Oslo", "Norway", "North", *lists])


def calendar_day(text):
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:])) if re.fullmatch("[0-9]{8}", text) else None
    except ValueError:
        return None


def plain_recovery(rows, listed):
    found = set()
    for file_name, line_no, value in rows:
        text = value.removesuffix("\r")
        fields = text.split("\t")
        if line_no == 1 or not text.strip() or len(fields) < 11:
            continue
        lists = [f.split(";") for f in fields[5:11]]
        names, at = [], 0
        while at < len(lists[0]):
            ends = [e for e in range(at + 2, min(len(lists[0]), at + 9) + 1) if ";".join(lists[0][at:e]) in listed]
            end = max(ends, default=at + 1)
            names.append(";".join(lists[0][at:end]))
            at = end
        for i, (name, _, _, price, quantity, day) in enumerate(zip(names, *lists[1:])):
            quantity = int(quantity) if re.fullmatch("[0-9]{1,9}", quantity) else None
            good = re.fullmatch(r"[0-9]{1,10}(\.[0-9]+)?", price)
            price = Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP) if good else None
            day = calendar_day(day)
            fault = "bad_quantity" if quantity is None else "bad_price" if price is None else "bad_date" if day is None else None
            found.add((file_name, line_no, i + 1, name, price, quantity, day, fault))
    return found


def names_table(spark, names):
    return spark.createDataFrame([(n,) for n in names], "product_name string")


def test_stored_exports_are_recovered_like_the_plain_version(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    load = RecoveredLoad(load_exports(spark, folder).lines, catalog(spark, folder))
    rows = recover_order_lines(load, f"{scratch}/s").collect()
    listed = {r.product_name for r in load.catalog.collect()}
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == plain_recovery([tuple(r) for r in load.lines.collect()], listed)


def plain_distance(a, b):
    d = {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_all_similar_names_are_found(spark):
    """Random words over three letters, from empty to twelve characters, one of them outside the basic plane."""
    draw = random.Random(7)
    words = [sorted({"".join(draw.choices("ab𝒳", k=draw.randrange(13))) for _ in range(150)} | {""}) for _ in range(2)]
    names, listed = (spark.createDataFrame([(w,) for w in ws], f"{c} string") for ws, c in zip(words, ("name", "listed_name")))
    expected = {(a, b, plain_distance(a, b)) for a in words[0] for b in words[1] if plain_distance(a, b) <= 2}
    assert {tuple(r) for r in similar_names(names, listed).collect()} == expected
    assert all(edit_distance(a, b) == min(plain_distance(a, b), 3) for a in words[0][:60] for b in words[1][:60])


def test_order_lines_are_stored_under_their_corrected_names(spark, scratch):
    lines = export_lines(spark, {"a.tsv": [HEADER, packed("Al Poe", "Green Tae;Green Tea;Rya;Cocoa;Green Tae", "1;2;3;4;5")]})
    listed = names_table(spark, ["Green Tea", "Green Tea", "Rye", "Ryb"])
    rows = correct_product_names(ExportLoad(lines), listed, f"{scratch}/s").collect()
    assert {tuple(r) for r in rows} == {("Green Tae", "Green Tea", 1, 1, 2), ("Rya", None, 1, 2, 1), ("Cocoa", None, None, 0, 1)}
    stored = spark.read.parquet(f"{scratch}/s/order_lines").collect()
    assert Counter(r.ProductName for r in stored) == {"Green Tea": 3, "Rya": 1, "Cocoa": 1}
    assert {r.ProductName for r in spark.read.parquet(f"{scratch}/s/review").collect()} == {"Rya", "Cocoa"}


def test_stored_names_are_corrected_like_the_plain_version(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    load = load_exports(spark, folder)
    listed = sorted({r.product_name for r in catalog(spark, folder).collect()})
    sold = Counter(item[0] for line in accepted_lines([tuple(r) for r in load.lines.collect()]) for item in line["items"])
    expected = set()
    for name in sold.keys() - set(listed):
        near = [(edit_distance(name, other), other) for other in listed]
        best = min(near)[0]
        ties = [other for distance, other in near if distance == best] if best <= 2 else []
        expected.add((name, ties[0] if len(ties) == 1 else None, best if ties else None, len(ties), sold[name]))
    found = correct_product_names(load, catalog(spark, folder), f"{scratch}/s").collect()
    assert {tuple(r) for r in found} == expected

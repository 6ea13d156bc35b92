"""Customer addresses by week and sales as known at month ends, against plain Python versions."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from fixtures import AL, HEADER, MEI, ZOE, export_lines
from ledgerloom.jobs import load_exports, manifest
from ledgerloom.plans.history import customer_history, sales_as_known
from ledgerloom.plans.load import ExportLoad
from plain_sales import accepted_lines

MANIFEST = "file_name string, period_start date, exported_at timestamp"


def month_end(day):
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)


def plain_history(rows, entries):
    week = {}
    for entry in entries:
        week[entry.file_name] = min(entry.period_start, week.get(entry.file_name, entry.period_start))
    places = defaultdict(dict)
    for line in accepted_lines(rows):  # in order, so the last line of a week stays
        if line["file"] in week:
            places[line["name"]][week[line["file"]]] = line["place"]
    found = set()
    for name, weeks in places.items():
        versions = []
        for start, place in sorted(weeks.items()):
            if not versions or versions[-1][1] != place:
                versions.append((start, place))
        ends = [start - timedelta(days=1) for start, _ in versions[1:]] + [None]
        found |= {(name, i + 1, *place, start, end) for i, ((start, place), end) in enumerate(zip(versions, ends))}
    return found


def plain_sales_as_known(rows, entries):
    known = {}
    for entry in entries:
        day = entry.exported_at.date()
        known[entry.file_name] = min(day, known.get(entry.file_name, day))
    delivered = [known[f] for f in {r[0] for r in rows} if f in known]
    lines = accepted_lines(rows)
    found, before, as_of = set(), {}, month_end(min(delivered))
    while as_of <= month_end(max(delivered)):
        now = defaultdict(lambda: [D(0), 0])
        for line in lines:
            corrected = known.get(line["file"].removesuffix(".tsv") + "_r2.tsv")
            if known.get(line["file"], date.max) <= as_of and (corrected is None or corrected > as_of):
                for item in line["items"]:
                    total = now[item[5].replace(day=1)]
                    total[0] += item[1] * item[4]
                    total[1] += 1
        found |= {(month, as_of, total, n, total - before.get(month, 0)) for month, (total, n) in now.items()}
        before, as_of = {month: total for month, (total, _) in now.items()}, month_end(as_of + timedelta(days=1))
    return found


def test_a_customer_who_moves_and_comes_back_has_three_versions(spark):
    moved = ZOE.replace("Delft", "Leiden")
    files = {"a.tsv": [HEADER, ZOE], "b.tsv": [HEADER, ZOE, moved], "c.tsv": [HEADER, moved], "d.tsv": [HEADER, MEI], "e.tsv": [HEADER, ZOE]}
    entries = [(f"{name}.tsv", date(2020, 1, 6) + timedelta(weeks=i), datetime(2020, 2, 1)) for i, name in enumerate("abcde")]
    rows = customer_history(ExportLoad(export_lines(spark, files), customers_only=True), spark.createDataFrame(entries, MANIFEST)).collect()
    assert [(r.version, r.City, r.valid_from, r.valid_to) for r in sorted(rows) if r.Name == "Zoe van Dam"] == [
        (1, "Delft", date(2020, 1, 6), date(2020, 1, 12)),
        (2, "Leiden", date(2020, 1, 13), date(2020, 2, 2)),
        (3, "Delft", date(2020, 2, 3), None),
    ]


def test_a_corrected_file_changes_a_closed_month(spark):
    files = {"a.tsv": [HEADER, MEI], "a_r2.tsv": [HEADER, MEI, MEI], "b.tsv": [HEADER, AL], "b_r2.tsv": [HEADER], "unlisted.tsv": [HEADER, ZOE]}
    exported = {"a.tsv": (2020, 1, 31), "b.tsv": (2020, 2, 1), "a_r2.tsv": (2020, 4, 30), "b_r2.tsv": (2020, 3, 1)}
    entries = [(name, date(2020, 1, 6), datetime(*day)) for name, day in exported.items()]
    entries = spark.createDataFrame(entries, MANIFEST)
    lines = export_lines(spark, files)
    found = {tuple(r) for r in sales_as_known(ExportLoad(lines), entries).collect()}
    assert found == plain_sales_as_known([tuple(r) for r in lines.collect()], entries.collect())
    january = sorted(r[1:] for r in found if r[0] == date(2020, 1, 1))
    assert [(as_of.month, total, change) for as_of, total, _, change in january] == [
        (1, D("20.50"), D("20.50")), (2, D("20.50"), 0), (3, D("20.50"), 0), (4, D("41.00"), D("20.50")),
    ]


def test_stored_exports_against_plain_versions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    load, entries = load_exports(spark, folder), manifest(spark, folder)
    rows, listed = [tuple(r) for r in load.lines.collect()], entries.collect()
    assert {tuple(r) for r in customer_history(load_exports(spark, folder, customers_only=True), entries).collect()} == plain_history(rows, listed)
    assert {tuple(r) for r in sales_as_known(load, entries).collect()} == plain_sales_as_known(rows, listed)

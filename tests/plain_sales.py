"""A plain Python model of the sales tables, one file and one order line at a time, to compare jobs with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal


def _day(text):
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:])) if re.fullmatch("[0-9]{8}", text) else None
    except ValueError:
        return None


def accepted_lines(rows):
    """Accepted lines of (file_name, line_no, value) rows as dicts, in order; ``items`` are their order lines."""
    found = []
    for file_name, line_no, value in sorted(rows):
        text = value.removesuffix("\r")
        fields = text.split("\t")
        if line_no == 1 or not text.strip() or len(fields) < 11:
            continue
        items = list(zip(*(f.split(";") for f in fields[5:11])))
        days = [_day(i[5]) for i in items]
        if not all(re.fullmatch("[0-9]{1,9}", i[4]) and re.fullmatch(r"[0-9]{1,10}(\.[0-9]+)?", i[3]) for i in items) or None in days:
            continue
        items = [(i[0], Decimal(i[3]).quantize(Decimal("0.01"), ROUND_HALF_UP), i[1], i[2], int(i[4]), d) for i, d in zip(items, days)]
        name = fields[0].strip()
        first, _, last = name.partition(" ")
        found.append({"file": file_name, "raw": fields[0], "name": name, "first": first, "last": last, "place": tuple(fields[1:5]), "items": items})
    return found


class PlainSales:
    """The six tables as dicts from natural row to id, with order lines by OrderID."""

    def __init__(self):
        self.region, self.country, self.customer, self.category, self.product = {}, {}, {}, {}, {}
        self.details, self.source, self.highest = {}, {}, 0

    def add(self, lines):
        """Add lines as one load: new rows are numbered in sorted order, and names mean their highest id."""

        def store(table, rows):
            for row in sorted(set(rows) - set(table)):
                table[row] = len(table) + 1

        def highest(table, name_of):
            ids = defaultdict(int)
            for row, at in table.items():
                ids[name_of(row)] = max(ids[name_of(row)], at)
            return ids

        items = [i for line in lines for i in line["items"]]
        store(self.region, [line["place"][3] for line in lines])
        store(self.country, [line["place"][2:] for line in lines])
        store(self.customer, [(line["first"], line["last"], *line["place"][:3]) for line in lines])
        store(self.category, [i[2:4] for i in items])
        store(self.product, [i[:3] for i in items])
        customers = highest(self.customer, lambda row: " ".join(filter(None, row[:2])) if row[1] else row[0])
        products = highest(self.product, lambda row: row[0])
        countries = highest(self.country, lambda row: row[0])
        categories = highest(self.category, lambda row: row[0])
        self.customer_country = {at: countries[row[4]] for row, at in self.customer.items()} | getattr(self, "customer_country", {})
        self.product_category = {at: categories[row[2]] for row, at in self.product.items()} | getattr(self, "product_category", {})
        for line in lines:
            for item in line["items"]:
                self.highest += 1
                self.details[self.highest] = (customers[line["name"]], products[item[0]], item[5], item[4])
                self.source[self.highest] = (line, item)

    def withdraw(self, file_name):
        for at in [at for at, (line, _) in self.source.items() if line["file"] == file_name]:
            del self.details[at], self.source[at]

    def rows(self):
        return {(at, *row) for at, row in self.details.items()}

    def totals(self):
        """(report, member) -> (total, order lines)."""
        customer, product = ({at: row for row, at in table.items()} for table in (self.customer, self.product))
        country = {at: row for row, at in self.country.items()}
        total, count = defaultdict(Decimal), Counter()
        for customer_id, product_id, _, quantity in self.details.values():
            first, last = customer[customer_id][:2]
            place = country[self.customer_country[customer_id]]
            for key in (("customer", f"{first} {last}" if last else first), ("country", place[0]), ("region", place[1])):
                total[key] += product[product_id][1] * quantity
                count[key] += 1
        return {key: (total[key], count[key]) for key in count}

    def natural_rows(self):
        """Each table as a multiset of natural rows, without ids."""
        details = Counter((line["name"], item[0], item[5], item[4]) for line, item in self.source.values())
        tables = {"Region": self.region, "Country": self.country, "Customer": self.customer, "ProductCategory": self.category, "Product": self.product}
        return {name: Counter(list(table)) for name, table in tables.items()} | {"OrderDetail": details}

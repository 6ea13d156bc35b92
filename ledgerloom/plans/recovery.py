"""A load that keeps every good order line of a damaged export line.

Two faults cost the ordinary load more than they should. A product name that holds the list separator is
cut into several elements, which shifts all names after it; and one bad quantity, price or date has the
whole line refused. Here such names are made whole by the catalog, and faults are judged per order line.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import validate as V
from ledgerloom.functions.text import split_list
from ledgerloom.operators.reshape import evaluate_once, unnest_linked_lists
from ledgerloom.plans import publish
from ledgerloom.plans.load import LINE_FIELDS, ExportLoad, accepted_lines, element_count
from ledgerloom.schema import LIST_FIELDS, PRICE_TYPE
from ledgerloom.session import shuffle_partitions, stage_table

LINE = ["file_name", "line_no"]


@F.udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def runs_from_left(runs):
    """The (start, length) runs that remain, from left to right, once none overlaps an earlier one.

    Each comes with the place where the one before it ended.
    """
    chosen, end = [], 0
    for start, length in runs:
        if start >= end:
            chosen.append([start, length, end])
            end = start + length
    return chosen


def cut_names(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per line with catalog names cut at their separators: the ``runs`` of elements to join again.

    Elements are matched with the pieces of such names. A run is a name if all its pieces stand in a row,
    so no line is compared with the whole catalog. Of runs with one start the longest counts.
    """
    names = catalog.select("product_name").where(F.contains("product_name", F.lit(";"))).distinct()
    split = names.select("product_name", split_list(F.col("product_name")).alias("all"))
    pieces = stage_table(split.select("product_name", F.size("all").alias("length"), F.posexplode("all").alias("at", "piece")), "name-pieces")
    elements = lines.select(*LINE, F.posexplode(split_list(F.col("ProductName"))).alias("place", "piece"))
    found = elements.join(pieces, "piece").groupBy(*LINE, (F.col("place") - F.col("at")).alias("start"), "product_name", "length").count()
    longest = found.where("count = length").groupBy(*LINE, "start").agg(F.max("length").alias("length"))
    runs = longest.groupBy(*LINE).agg(F.sort_array(F.collect_list(F.array("start", "length"))).alias("runs"))
    return stage_table(runs.select(*LINE, runs_from_left("runs").alias("runs")), "cut-names")


def _joined(names: Column, runs: Column) -> Column:
    """The list ``names`` with each of ``runs`` joined to one element."""
    parts = F.transform(
        runs,
        lambda r: F.concat(F.slice(names, r[2] + 1, r[0] - r[2]), F.array(F.array_join(F.slice(names, r[0] + 1, r[1]), ";"))),
    )
    last = F.element_at(runs, -1)
    return F.when(runs.isNull(), names).otherwise(F.concat(F.flatten(parts), F.slice(names, last[0] + last[1] + 1, F.size(names))))


class RecoveredLoad(ExportLoad):
    """The sales model of all order lines without a fault, whatever else their export line holds."""

    def __init__(self, lines: DataFrame, catalog: DataFrame, num_buckets: int | None = None):
        super().__init__(lines, num_buckets, in_order=True)
        self.catalog = catalog

    @cached_property
    def marked(self) -> DataFrame:
        """Data lines with all eleven fields, and the ``runs`` of name elements to join."""
        whole = self.parsed.where("field_count >= 11")
        return whole.join(cut_names(whole, self.catalog), LINE, "left")

    @staticmethod
    def judged(marked: DataFrame) -> DataFrame:
        """Every order line of ``marked`` lines, with its own first ``fault`` or null. Narrow."""
        fields = [c for c in marked.columns if c != "ProductName"]
        names = evaluate_once(marked, fields, elements=split_list(F.col("ProductName")))
        names = evaluate_once(names, fields, ProductName=_joined(F.col("elements"), F.col("runs")))
        others = [k for k in LIST_FIELDS if k != "ProductName"]
        shortest = F.least(F.size("ProductName"), *[element_count(F.col(k)) for k in others])
        named = accepted_lines(names.withColumn("n_kept", shortest.cast("int")).withColumn("reason", F.lit(None)))
        lists = {k: F.col(k) if k == "ProductName" else split_list(F.col(k)) for k in LIST_FIELDS}
        items = unnest_linked_lists(named, lists, keep=[*LINE, *LINE_FIELDS], length=F.col("n_kept"))
        quantity, price, day = F.col("QuantityOrdered"), F.col("ProductUnitPrice"), F.col("OrderDate")
        fault = (
            F.when(~V.valid_quantity(quantity), "bad_quantity").when(~V.valid_price(price), "bad_price").when(~V.valid_date(day), "bad_date")
        )
        return items.withColumns(
            {
                "fault": fault,
                "QuantityOrdered": F.when(V.valid_quantity(quantity), quantity.try_cast("int")),
                "ProductUnitPrice": F.when(V.valid_price(price), price.try_cast(PRICE_TYPE)),
                "OrderDate": V.parse_date(day),
            }
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Data lines that lack fields; nothing can be recovered of them."""
        return self.parsed.where("field_count < 11").select(*LINE, F.lit("field_count").alias("reason"))

    @cached_property
    def staged(self) -> DataFrame:
        """The order lines without fault in arrival order, stored once (see ``ExportLoad.staged``)."""
        ranged = self.marked.repartitionByRange(self.num_buckets or shuffle_partitions(self.spark), *LINE).sortWithinPartitions(*LINE)
        good = self.judged(ranged).where("fault IS NULL").drop("fault")
        return stage_table(good.withColumn("place", F.monotonically_increasing_id()), "recovered-lines")

    @cached_property
    def accepted(self) -> DataFrame:
        """The scalar fields of lines with a good order line, once per such order line.

        Any position may be missing, so none stands for the line; dimensions take distinct rows anyway.
        """
        return self.staged.select(*LINE, *LINE_FIELDS)


def recover_order_lines(load: RecoveredLoad, store_dir: str) -> DataFrame:
    """Publish the six tables of all good order lines, and return every order line with its fault.

    Faulty order lines go to ``<store_dir>/order_lines/fault=...``, beside the good ones (``fault`` null).
    Lines that lack fields are in the published quarantine.
    """
    columns = [*LINE, "position", "ProductName", "ProductUnitPrice", "QuantityOrdered", "OrderDate", "fault"]
    path = f"{store_dir.rstrip('/')}/order_lines"
    load.judged(load.marked).select(*columns).write.partitionBy("fault").parquet(path)
    publish.normalize_export(load, store_dir)
    schema = "file_name string, line_no bigint, position int, ProductName string, ProductUnitPrice decimal(12,2), QuantityOrdered int, OrderDate date, fault string"
    return load.spark.read.schema(schema).parquet(path)

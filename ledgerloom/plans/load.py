"""The normalizing load as a lazily built model over a DataFrame of export lines.

``ExportLoad`` derives, from raw export lines: parsed data lines, rejects with reasons,
accepted lines, order lines, the five dimensions with dense sorted ids, their lookups (natural
key -> highest id) and the OrderDetail fact numbered in arrival order. Each piece is a
DataFrame built on first use, so a report only pays for what it reads.

Plan shape at scale:

* Parsing, validation and unnesting are narrow: they run in the scan stage, per line. Input
  with fewer splits than the cluster has cores is spread first (``sources.exports``).
* The unnested order lines of accepted lines, with their line's fields, are written once per
  load as Parquet in the reliable checkpoint folder (``staged``). Every dimension, lookup, the
  fact and the reports read that table, so the packed text is parsed and split once, and the
  shuffles downstream see real sizes for adaptive broadcast decisions.
* Dimensions come from partial (map-side) aggregation of distinct tuples, so only distinct
  values are shuffled.
* Dense ids use range buckets checkpointed in the reliable checkpoint folder
  (``operators.keys``), never a single-partition window.
* For OrderIDs, packed lines are put in order once, before they are unnested. Each order line then
  keeps its place in the partition that wrote it, and one offset per partition completes its number.
* A single report leaves the lists packed: they are stored as they are, and only the lists and lines
  that it reads are unnested.
* Reports aggregate the priced order lines by customer name before touching the customer
  dimensions, so the big side is reduced before any customer join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import validate as V
from ledgerloom.functions.money import line_amount
from ledgerloom.functions.text import first_name, full_name, last_name, split_list, strip_whitespace
from ledgerloom.operators.keys import arrival_ids, dense_ids, key_map, stored_row_ids
from ledgerloom.operators.reshape import evaluate_once, unnest_linked_lists
from ledgerloom.schema import LIST_FIELDS, PRICE_TYPE
from ledgerloom.session import shuffle_partitions, stage_table
from ledgerloom.sources.exports import scan_packed_tsv

REJECT_REASONS = ["field_count", "bad_quantity", "bad_price", "bad_date"]


def element_count(field: Column, separator: str = ";") -> Column:
    """Number of ``separator``-split elements (empty ones included) without building the array."""
    return F.octet_length(field) - F.octet_length(F.replace(field, F.lit(separator), F.lit(""))) + 1


def reject_reason(n: Column, equal: Column) -> Column:
    """First reason to refuse a data line, null if it is accepted.

    Only positions 1..``n`` (the shortest list) are validated. When all six lists have the same length
    (``equal``), quantities, prices and dates are checked with one linear search over the whole field
    each; only unequal lines split and check element-wise.
    """

    def all_valid(name: str, whole_field: Callable[[Column], Column], element: Callable[[Column], Column]) -> Column:
        field = F.col(name)
        return F.when(equal, whole_field(field)).otherwise(F.forall(F.slice(split_list(field), 1, n), element))

    return (
        F.when(F.col("field_count") < 11, F.lit("field_count"))
        .when(~all_valid("QuantityOrdered", V.list_all_valid_quantities, V.valid_quantity), F.lit("bad_quantity"))
        .when(~all_valid("ProductUnitPrice", V.list_all_valid_prices, V.valid_price), F.lit("bad_price"))
        .when(~all_valid("OrderDate", V.list_all_valid_dates, V.valid_date), F.lit("bad_date"))
    )


LINE_FIELDS = ["n_kept", "Name", "name_key", "FirstName", "LastName", "Address", "City", "Country", "Region"]


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Accepted packed lines with the customer's stripped name split into first and last name."""
    name = strip_whitespace(F.col("Name"))
    return (
        checked.where(F.col("reason").isNull())
        .withColumn("name_key", name)
        .withColumn("FirstName", first_name(F.col("name_key")))
        .withColumn("LastName", last_name(F.col("name_key")))
    )


def check_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines with kept length ``n_kept`` and reject ``reason`` (null when accepted).

    Fields may be megabytes long, so elements are counted once per line, and the reason is found once.
    """
    counts = F.array(*[element_count(F.col(k)).cast("int") for k in LIST_FIELDS])
    counted = evaluate_once(parsed, parsed.columns, _counts=counts)
    each = [F.col("_counts")[i] for i in range(len(LIST_FIELDS))]
    n, equal = F.least(*each), F.least(*each) == F.greatest(*each)
    return evaluate_once(counted.withColumn("n_kept", n), [*parsed.columns, "n_kept"], reason=reject_reason(n, equal))


def unnest_accepted(accepted: DataFrame, fields: Sequence[str] = LIST_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Every kept order line of accepted lines, with the line's fields and its converted ``fields``.

    Narrow (no shuffle), so it serves batch loads and streams alike. Only the lists named are split.
    ``keep`` names further columns of the lines to repeat.
    """
    lists = {k: split_list(F.col(k)) for k in fields}
    exploded = unnest_linked_lists(accepted, lists, keep=["file_name", "line_no", *LINE_FIELDS, *keep], length=F.col("n_kept"))
    converted = {
        "ProductUnitPrice": F.col("ProductUnitPrice").try_cast(PRICE_TYPE),
        "QuantityOrdered": F.col("QuantityOrdered").try_cast("int"),
        "OrderDate": V.checked_date(F.col("OrderDate")),
    }
    return exploded.select(
        "file_name", "line_no", "position", *LINE_FIELDS, *keep, *[converted.get(k, F.col(k)).alias(k) for k in fields]
    )


def kept_days() -> Column:
    """Order dates of an accepted line as a list of yyyyMMdd texts, which sort as their dates do."""
    return F.slice(split_list(F.col("OrderDate")), 1, F.col("n_kept"))


class ExportLoad:
    """Normalized sales model of a DataFrame of export lines (file_name, line_no, value).

    What is stored of the export depends on what will be read:

    * by default, all order lines;
    * with ``in_order``, all order lines in arrival order, as OrderIDs need them;
    * with ``packed``, the accepted lines with their lists still packed. Filters on a line then apply
      before it is unnested, which suits reports on one customer or a few lines;
    * with ``customers_only``, one narrow row per accepted line and no order line.

    With ``repeat_fields``, every stored order line holds all fields of its line, not only the first one.
    """

    arrival_order = ["file_name", "line_no", "position"]

    def __init__(
        self,
        lines: DataFrame,
        num_buckets: int | None = None,
        customers_only: bool = False,
        in_order: bool = False,
        packed: bool = False,
        repeat_fields: bool = False,
    ):
        self.lines = lines
        self.customers_only = customers_only
        self.in_order = in_order
        self.packed = packed
        self.repeat_fields = repeat_fields
        self.spark = lines.sparkSession
        self.num_buckets = num_buckets

    # ----------------------------------------------------------------- parsing and rejects
    @cached_property
    def parsed(self) -> DataFrame:
        """Data lines with their eleven positional fields (see ``scan_packed_tsv``)."""
        return scan_packed_tsv(self.lines)

    @cached_property
    def checked(self) -> DataFrame:
        """Parsed lines with kept length ``n_kept`` and reject ``reason``."""
        return check_lines(self.parsed)

    @cached_property
    def rejects(self) -> DataFrame:
        """Refused data lines: file_name, line_no, reason."""
        return self.checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")

    @cached_property
    def accepted_raw(self) -> DataFrame:
        """Accepted packed lines with the customer's stripped name split into first and last name."""
        return accepted_lines(self.checked)

    @cached_property
    def staged(self) -> DataFrame:
        """Every order line of the accepted lines, stored once as Parquet.

        Columns: file_name, line_no, position, name_key, the six converted list elements, ``place``, the
        row's number in the partition that wrote it, and the line's other fields (``LINE_FIELDS``), which
        only its first order line holds unless ``repeat_fields`` is set. Every accepted line keeps at least one order line (a split never
        yields an empty list), so ``position == 1`` rows are exactly one row per accepted line.
        """
        accepted = self.accepted_raw
        if self.in_order:
            keys = ["file_name", "line_no"]
            ranged = self.lines.repartitionByRange(self.num_buckets or shuffle_partitions(self.spark), *keys)
            accepted = accepted_lines(check_lines(scan_packed_tsv(ranged.sortWithinPartitions(*keys))))
        lines = unnest_accepted(accepted)
        if not self.repeat_fields:
            lines = lines.withColumns({c: F.when(F.col("position") == 1, F.col(c)) for c in LINE_FIELDS if c != "name_key"})
        return stage_table(lines.withColumn("place", F.monotonically_increasing_id()), "order-lines")

    @cached_property
    def packed_lines(self) -> DataFrame:
        """Accepted lines with their lists as written, stored once as Parquet."""
        return stage_table(self.accepted_raw.select("file_name", "line_no", *LINE_FIELDS, *LIST_FIELDS), "packed-lines")

    @cached_property
    def numbered(self) -> DataFrame:
        """Every order line with its OrderID, which counts them in (file_name, line_no, position) order."""
        ordered = self if self.in_order else ExportLoad(self.lines, self.num_buckets, in_order=True)
        return stored_row_ids(ordered.staged, "place", "OrderID")

    @cached_property
    def accepted(self) -> DataFrame:
        """One row per accepted line: file_name, line_no, n_kept and the line's scalar fields."""
        if self.customers_only:
            return stage_table(self.accepted_raw.select("file_name", "line_no", *LINE_FIELDS), "accepted-lines")
        if self.packed:
            return self.packed_lines.select("file_name", "line_no", *LINE_FIELDS)
        return self.staged.where(F.col("position") == 1).select("file_name", "line_no", *LINE_FIELDS)

    def order_lines(self, fields: list[str], keep: list[str] | None = None) -> DataFrame:
        """One row per kept order line of the accepted lines, with the requested list fields.

        ``fields`` names export list fields (price, quantity and date already converted to
        decimal(12,2), int and date); ``keep`` names line-level columns to repeat: ``name_key``, and others
        if the load is ``packed`` or has ``repeat_fields``.
        """
        keep = ["file_name", "line_no"] + [k for k in (keep or []) if k not in ("file_name", "line_no")]
        lines = unnest_accepted(self.packed_lines, fields) if self.packed else self.staged
        return lines.select(*keep, "position", *fields)

    @cached_property
    def last_order_date(self) -> date | None:
        """The largest OrderDate of all order lines. Packed lines are not unnested for it."""
        if self.packed:
            last = self.packed_lines.agg(F.max(F.array_max(kept_days())).alias("last"))
            return last.select(V.checked_date(F.col("last"))).first()[0]
        return self.order_lines(["OrderDate"]).agg(F.max("OrderDate")).first()[0]

    # ------------------------------------------------------------------------- dimensions
    def _ids(self, df: DataFrame, order: list[str], id_col: str) -> DataFrame:
        return dense_ids(df, order, id_col, self.num_buckets)

    @cached_property
    def dim_region(self) -> DataFrame:
        distinct = self.accepted.select("Region").distinct()
        return self._ids(distinct, ["Region"], "RegionID").select("RegionID", "Region")

    @cached_property
    def map_region(self) -> DataFrame:
        return key_map(self.dim_region, "Region", "RegionID")

    @cached_property
    def dim_country(self) -> DataFrame:
        pairs = self.accepted.select("Country", "Region").distinct()
        resolved = pairs.join(self.map_region, "Region")
        return self._ids(resolved, ["Country", "Region"], "CountryID").select("CountryID", "Country", "RegionID")

    @cached_property
    def map_country(self) -> DataFrame:
        return key_map(self.dim_country, "Country", "CountryID")

    @cached_property
    def dim_customer(self) -> DataFrame:
        tuples = self.accepted.select("FirstName", "LastName", "Address", "City", "Country").distinct()
        numbered = self._ids(tuples, ["FirstName", "LastName", "Address", "City", "Country"], "CustomerID")
        resolved = numbered.join(self.map_country, "Country")
        return resolved.select("CustomerID", "FirstName", "LastName", "Address", "City", "CountryID")

    @cached_property
    def map_customer(self) -> DataFrame:
        named = self.dim_customer.select(full_name(F.col("FirstName"), F.col("LastName")).alias("Name"), "CustomerID")
        return key_map(named, "Name", "CustomerID")

    # Largest texts are found by sorting, so order lines are first reduced to their distinct rows, which are stored.
    # Products and categories share these rows, so one pass over the order lines finds both.
    @cached_property
    def described_products(self) -> DataFrame:
        """Distinct (ProductName, ProductUnitPrice, ProductCategory, ProductCategoryDescription) of all order lines."""
        columns = ["ProductName", "ProductUnitPrice", "ProductCategory", "ProductCategoryDescription"]
        return stage_table(self.order_lines(columns).select(*columns).distinct(), "described-products")

    @cached_property
    def product_rows(self) -> DataFrame:
        """Distinct (ProductName, ProductUnitPrice, ProductCategory) of all order lines."""
        return self.described_products.select("ProductName", "ProductUnitPrice", "ProductCategory").distinct()

    @cached_property
    def category_rows(self) -> DataFrame:
        """Distinct (ProductCategory, ProductCategoryDescription) of all order lines."""
        return self.described_products.select("ProductCategory", "ProductCategoryDescription").distinct()

    @cached_property
    def dim_product_category(self) -> DataFrame:
        numbered = self._ids(self.category_rows, ["ProductCategory", "ProductCategoryDescription"], "ProductCategoryID")
        return numbered.select("ProductCategoryID", "ProductCategory", "ProductCategoryDescription")

    @cached_property
    def map_product_category(self) -> DataFrame:
        return key_map(self.dim_product_category, "ProductCategory", "ProductCategoryID")

    @cached_property
    def dim_product(self) -> DataFrame:
        numbered = self._ids(self.product_rows, ["ProductName", "ProductUnitPrice", "ProductCategory"], "ProductID")
        resolved = numbered.join(self.map_product_category, "ProductCategory")
        return resolved.select("ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID")

    @cached_property
    def map_product(self) -> DataFrame:
        return key_map(self.dim_product, "ProductName", "ProductID")

    # ------------------------------------------------------------------------------ fact
    def order_details(self, numbered: DataFrame, *keep: str) -> DataFrame:
        """OrderDetail rows of order lines that have an OrderID, and the columns to ``keep`` of them.

        Both lookups are stored first, so their size is known and small ones never move the order lines.
        """
        customers, products = stage_table(self.customer_ids, "customer-ids"), stage_table(self.map_product, "product-ids")
        found = numbered.join(customers, "name_key").join(products, "ProductName")
        return found.select("OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered", *keep)

    @cached_property
    def fact_order_detail(self) -> DataFrame:
        """OrderDetail: one row per order line, OrderID in (file_name, line_no, position) order."""
        return self.order_details(self.numbered)

    def first_order_details(self, n: int) -> DataFrame:
        """The first ``n`` rows of OrderDetail, for a ``packed`` load: no line after the n-th is unnested for them.

        Every line has an order line, so the first ``n`` lines are enough, and their list sizes tell
        which of them are needed.
        """
        keys = ["file_name", "line_no"]
        first = self.packed_lines.select(*keys, "n_kept").orderBy(*keys).limit(n)
        first = arrival_ids(first, keys, "n_kept", "first_order_id", 1).where(F.col("first_order_id") <= n)
        needed = F.broadcast(first.select(*keys, "first_order_id"))
        lines = unnest_accepted(self.packed_lines.join(needed, keys, "left_semi")).join(needed, keys)
        numbered = lines.withColumn("OrderID", F.col("first_order_id") + F.col("position") - 1)
        return self.order_details(numbered.where(F.col("OrderID") <= n))

    # ------------------------------------------------------------------ report building blocks
    # Ids follow the ascending order of the natural tuples, so "the highest id of a name" is
    # "the largest tuple with that name". Reports resolve names that way, with one aggregate,
    # and only attach dense ids to already aggregated results.
    @cached_property
    def product_resolution(self) -> DataFrame:
        """ProductName -> price, category and category description of the row lookups pick.

        The description is the one of the category row the category name resolves to.
        """
        best = self.product_rows.groupBy("ProductName").agg(
            F.max(F.struct("ProductUnitPrice", "ProductCategory")).alias("_best")
        )
        categories = self.category_resolution
        resolved = best.select(
            "ProductName", F.col("_best.ProductUnitPrice").alias("ProductUnitPrice"),
            F.col("_best.ProductCategory").alias("ProductCategory"),
        ).join(categories, "ProductCategory")
        return stage_table(resolved, "product-lookup")

    @cached_property
    def category_resolution(self) -> DataFrame:
        """ProductCategory -> the description of the category row its name resolves to."""
        return self.category_rows.groupBy("ProductCategory").agg(
            F.max("ProductCategoryDescription").alias("ProductCategoryDescription")
        )

    @cached_property
    def country_region(self) -> DataFrame:
        """Country -> the Region of the country row its name resolves to."""
        return self.accepted.groupBy("Country").agg(F.max("Region").alias("Region"))

    @cached_property
    def customer_resolution(self) -> DataFrame:
        """name_key -> the customer row order lines resolve to, with its country's region."""
        tuples = self.accepted.groupBy("name_key").agg(
            F.max(F.struct("FirstName", "LastName", "Address", "City", "Country")).alias("_best")
        )
        flat = tuples.select("name_key", "_best.*")
        return stage_table(flat.join(self.country_region, "Country"), "customer-lookup")

    @cached_property
    def sales_lines(self) -> DataFrame:
        """The fact as reports need it, without ids: one row per order line, priced.

        Columns: file_name, line_no, position, name_key (the customer's lookup name),
        ProductName, ProductCategory, ProductUnitPrice, OrderDate, QuantityOrdered and the exact
        decimal ``amount``. The product side is a stored table of one row per product name: its
        size is known when the join is planned, so a small one never moves the order lines.
        """
        lines = self.order_lines(["ProductName", "QuantityOrdered", "OrderDate"], keep=["name_key"])
        priced = lines.join(self.product_resolution, "ProductName")
        return priced.select(
            "file_name",
            "line_no",
            "position",
            "name_key",
            "ProductName",
            "ProductCategory",
            "ProductUnitPrice",
            "OrderDate",
            "QuantityOrdered",
            line_amount(F.col("ProductUnitPrice"), F.col("QuantityOrdered")).alias("amount"),
        )

    @cached_property
    def customer_ids(self) -> DataFrame:
        """name_key -> CustomerID, as order lines resolve it."""
        return self.map_customer.withColumnRenamed("Name", "name_key")

    @cached_property
    def customer_attributes(self) -> DataFrame:
        """name_key -> CustomerID and the resolved customer row with its country and region."""
        return self.customer_ids.join(self.customer_resolution, "name_key")

    def tables(self) -> dict[str, DataFrame]:
        """The six normalized tables, parents first."""
        return {
            "Region": self.dim_region,
            "Country": self.dim_country,
            "Customer": self.dim_customer,
            "ProductCategory": self.dim_product_category,
            "Product": self.dim_product,
            "OrderDetail": self.fact_order_detail,
        }

"""Data-quality jobs: what the load silently resolves, drops or cuts, and how deliveries compare
with the sender's manifest and the supplied product catalog.

Each job returns the offending rows (or per-field counts), so the checks can gate a load or
feed a data-quality dashboard. All work is joins and aggregations; the catalog and manifest are
joined like any table and broadcast by adaptive execution only when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import full_name, has_content, has_outer_whitespace
from ledgerloom.functions.validate import checked_date
from ledgerloom.operators.reshape import evaluate_once
from ledgerloom.plans.load import ExportLoad, element_count, kept_days
from ledgerloom.schema import EXPORT_FIELDS, LIST_FIELDS
from ledgerloom.sources.exports import classify_lines


def duplicate_natural_keys(load: ExportLoad) -> DataFrame:
    """Natural keys held by two or more rows of a dimension, with the id lookups pick."""
    keyed = [
        ("Region", load.dim_region.select(F.col("Region").alias("natural_key"), F.col("RegionID").alias("id"))),
        ("Country", load.dim_country.select(F.col("Country").alias("natural_key"), F.col("CountryID").alias("id"))),
        (
            "Customer",
            load.dim_customer.select(
                full_name(F.col("FirstName"), F.col("LastName")).alias("natural_key"), F.col("CustomerID").alias("id")
            ),
        ),
        (
            "ProductCategory",
            load.dim_product_category.select(
                F.col("ProductCategory").alias("natural_key"), F.col("ProductCategoryID").alias("id")
            ),
        ),
        ("Product", load.dim_product.select(F.col("ProductName").alias("natural_key"), F.col("ProductID").alias("id"))),
    ]
    parts = [
        df.groupBy("natural_key")
        .agg(F.count("*").alias("rows"), F.max("id").alias("chosen_id"))
        .where(F.col("rows") >= 2)
        .select(F.lit(name).alias("dimension"), "natural_key", "rows", "chosen_id")
        for name, df in keyed
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("dimension", "natural_key")


def unreferenced_dimension_rows(load: ExportLoad) -> DataFrame:
    """Customer and product rows no order line resolves to, with the id that shadows them.

    Every accepted line yields at least one order line and every dimension member comes from
    those lines, so each natural key occurs in the fact and its lookup id is referenced; the
    unreferenced rows are exactly those whose id is not their key's lookup id. That is checked
    against the lookups (one row per key) instead of the whole fact.
    """
    customers = load.dim_customer.select(
        F.col("CustomerID").alias("id"), full_name(F.col("FirstName"), F.col("LastName")).alias("natural_key")
    )
    customer_map = load.map_customer.select(F.col("Name").alias("natural_key"), F.col("CustomerID").alias("shadowed_by"))
    products = load.dim_product.select(F.col("ProductID").alias("id"), F.col("ProductName").alias("natural_key"))
    product_map = load.map_product.select(F.col("ProductName").alias("natural_key"), F.col("ProductID").alias("shadowed_by"))
    shadowed_customers = customers.join(customer_map, "natural_key").where(F.col("id") != F.col("shadowed_by"))
    shadowed_products = products.join(product_map, "natural_key").where(F.col("id") != F.col("shadowed_by"))
    return (
        shadowed_customers.select(F.lit("Customer").alias("dimension"), "id", "natural_key", "shadowed_by")
        .unionByName(shadowed_products.select(F.lit("Product").alias("dimension"), "id", "natural_key", "shadowed_by"))
        .orderBy("dimension", "id")
    )


# Empty elements of a ';' list: positions at the start or after a ';' that end at a ';' or the end.
_EMPTY_ELEMENT = r"(?:\A|(?<=;))(?=;|\z)"


def empty_export_fields(load: ExportLoad) -> DataFrame:
    """Per export field: lines leaving it empty, lines padding it, and empty list elements."""
    full = load.parsed.where(F.col("field_count") >= 11)
    aggs = []
    for f in EXPORT_FIELDS:
        c = F.col(f)
        aggs.append(F.count_if(~has_content(c)).alias(f"{f}__empty"))
        aggs.append(F.count_if(has_content(c) & has_outer_whitespace(c)).alias(f"{f}__padded"))
        empty_elements = F.sum(F.regexp_count(c, F.lit(_EMPTY_ELEMENT))) if f in LIST_FIELDS else F.lit(0)
        aggs.append(F.coalesce(empty_elements.cast("long"), F.lit(0)).alias(f"{f}__elements"))
    counts = full.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"{f}__empty").alias("empty_lines"),
                    F.col(f"{f}__padded").alias("padded_lines"),
                    F.col(f"{f}__elements").alias("empty_elements"),
                )
                for f in EXPORT_FIELDS
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.*")


def unknown_product_lines(load: ExportLoad, catalog: DataFrame) -> DataFrame:
    """Order lines whose product name is not spelled exactly as in the product catalog."""
    names = catalog.select(F.col("product_name").alias("ProductName")).distinct()
    lines = load.order_lines(["ProductName"])
    return lines.join(names, "ProductName", "left_anti").select("file_name", "line_no", "position", "ProductName")


def catalog_vs_sold_products(load: ExportLoad, catalog: DataFrame) -> DataFrame:
    """(name, price, category) tuples sold but not in the catalog, and listed but never sold."""
    sold = load.dim_product.join(load.dim_product_category, "ProductCategoryID").select(
        F.col("ProductName").alias("product_name"),
        F.col("ProductUnitPrice").alias("unit_price"),
        F.col("ProductCategory").alias("category"),
    ).distinct()
    listed = catalog.select("product_name", "unit_price", "category").distinct()
    export_only = sold.subtract(listed).select(F.lit("export_only").alias("side"), "*")
    catalog_only = listed.subtract(sold).select(F.lit("catalog_only").alias("side"), "*")
    return export_only.unionByName(catalog_only).orderBy("side", "product_name", "unit_price", "category")


def truncated_order_lists(load: ExportLoad) -> DataFrame:
    """Data lines whose six linked lists differ in length, with each count and the kept length."""
    names = ["n_names", "n_categories", "n_descriptions", "n_prices", "n_quantities", "n_dates"]
    full = load.parsed.where(F.col("field_count") >= 11)
    counted = full.select(
        "file_name", "line_no", *[element_count(F.col(f)).cast("int").alias(n) for f, n in zip(LIST_FIELDS, names)]
    )
    unequal = F.lit(False)
    for n in names[1:]:
        unequal = unequal | (F.col(n) != F.col(names[0]))
    return counted.where(unequal).withColumn("kept", F.least(*[F.col(n) for n in names]))


def file_period_start(manifest: DataFrame) -> DataFrame:
    """file_name -> the smallest period_start among its manifest entries."""
    return manifest.groupBy("file_name").agg(F.min("period_start").alias("period_start"))


def late_order_lines(load: ExportLoad, manifest: DataFrame) -> DataFrame:
    """Per listed file: order lines dated before the week the file covers."""
    lines = load.order_lines(["OrderDate"]).join(file_period_start(manifest), "file_name")
    late = lines.where(F.col("OrderDate") < F.col("period_start"))
    return late.groupBy("file_name").agg(
        F.count("*").alias("late_lines"),
        F.min("OrderDate").alias("earliest_order_date"),
        F.max(F.datediff("period_start", "OrderDate")).cast("int").alias("max_days_late"),
    ).orderBy("file_name")


def price_change_history(load: ExportLoad) -> DataFrame:
    """Products sold at several prices: per price, first and last order date and line count.

    The window counting a name's prices runs over one row per (name, price).
    """
    per_price = load.order_lines(["ProductName", "ProductUnitPrice", "OrderDate"]).groupBy("ProductName", "ProductUnitPrice").agg(
        F.min("OrderDate").alias("first_order_date"), F.max("OrderDate").alias("last_order_date"), F.count("*").alias("order_lines")
    )
    prices = F.count("*").over(Window.partitionBy("ProductName"))
    return per_price.withColumn("_prices", prices).where(F.col("_prices") >= 2).drop("_prices").orderBy(
        "ProductName", "ProductUnitPrice"
    )


def validate_export_manifest(load: ExportLoad, manifest: DataFrame) -> DataFrame:
    """Delivered files against the manifest: missing, unlisted, undeclared, short, long or ok."""
    listed = manifest.groupBy("file_name").agg(F.max("declared_lines").alias("declared_lines")).withColumn("listed", F.lit(True))
    arrived = load.parsed.groupBy("file_name").agg(F.count("*").alias("arrived_lines"))
    delivered = (
        load.lines.select("file_name").distinct().join(arrived, "file_name", "left")
        .select("file_name", F.coalesce("arrived_lines", F.lit(0)).alias("arrived_lines"), F.lit(True).alias("delivered"))
    )
    both = listed.join(delivered, "file_name", "full")
    is_listed = F.coalesce(F.col("listed"), F.lit(False))
    is_delivered = F.coalesce(F.col("delivered"), F.lit(False))
    status = (
        F.when(~is_delivered, "missing")
        .when(~is_listed, "unlisted")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("arrived_lines") < F.col("declared_lines"), "short")
        .when(F.col("arrived_lines") > F.col("declared_lines"), "long")
        .otherwise("ok")
    )
    return both.select(
        "file_name",
        is_listed.alias("listed"),
        is_delivered.alias("delivered"),
        "declared_lines",
        "arrived_lines",
        status.alias("status"),
    ).orderBy("file_name")


def export_file_profile(load: ExportLoad) -> DataFrame:
    """Per delivered file: physical, data, blank, rejected and order lines, date range, CRLF.

    List lengths count the order lines, and yyyyMMdd texts sort as their dates, so no line is unnested.
    """
    classified = classify_lines(load.lines)
    physical = classified.groupBy("file_name").agg(
        F.count("*").alias("physical_lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
        F.count_if(~F.col("is_header") & ~F.col("is_blank")).alias("data_lines"),
        F.bool_or("has_cr").alias("crlf"),
    )
    accepted = F.col("reason").isNull()
    dated = evaluate_once(load.checked, ["file_name", "reason", "n_kept"], _days=F.when(accepted, kept_days()))
    checked = dated.groupBy("file_name").agg(
        F.count_if(~accepted).alias("rejected_lines"),
        F.sum(F.when(accepted, F.col("n_kept"))).alias("order_lines"),
        F.min(checked_date(F.array_min("_days"))).alias("first_order_date"),
        F.max(checked_date(F.array_max("_days"))).alias("last_order_date"),
    )
    profile = physical.join(checked, "file_name", "left")
    return profile.select(
        "file_name",
        "physical_lines",
        "data_lines",
        "blank_lines",
        F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
        F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
        "first_order_date",
        "last_order_date",
        "crlf",
    ).orderBy("file_name")


def duplicate_export_lines(load: ExportLoad) -> DataFrame:
    """Data-line texts occurring more than once, with counts and the first occurrence.

    Lines can be megabytes long, so candidates are found by grouping a 256-bit digest of the
    text (a small shuffle key); only lines whose digest repeats move with their text, and the
    exact grouping by text among those confirms every duplicate byte for byte.
    """
    data = _data_texts(load)
    digests = data.select("file_name", "line_no", F.sha2(F.col("text"), 256).alias("_digest"), "text")
    repeated = digests.groupBy("_digest").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2).select("_digest")
    candidates = digests.join(repeated, "_digest", "left_semi")
    grouped = candidates.groupBy("text").agg(
        F.count("*").alias("occurrences"),
        F.countDistinct("file_name").alias("files"),
        F.min(F.struct("file_name", "line_no")).alias("_first"),
    )
    return grouped.where(F.col("occurrences") >= 2).select(
        F.col("text").alias("value"),
        "occurrences",
        "files",
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.line_no").alias("first_line_no"),
    ).orderBy("first_file_name", "first_line_no")


def _data_texts(load: ExportLoad) -> DataFrame:
    """Data lines (not header, not blank) with their text after removing one trailing CR."""
    classified = classify_lines(load.lines)
    return classified.where(~F.col("is_header") & ~F.col("is_blank")).select("file_name", "line_no", "text")


__all__ = [
    "duplicate_natural_keys",
    "unreferenced_dimension_rows",
    "empty_export_fields",
    "unknown_product_lines",
    "catalog_vs_sold_products",
    "truncated_order_lists",
    "late_order_lines",
    "price_change_history",
    "validate_export_manifest",
    "export_file_profile",
    "duplicate_export_lines",
]

"""Order lines held against the product catalog: a load that refuses unknown products, and a price audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.load import ExportLoad
from ledgerloom.session import stage_table


def strict_load(load: ExportLoad, catalog: DataFrame, store_dir: str) -> DataFrame:
    """Store the order lines of files without unknown products; return one row per file.

    A file with an order line whose product name the catalog lacks is refused whole. Names count as
    spelled; one listed twice takes the price of its highest product id. Order lines of loaded files
    go to ``<store_dir>/order_lines``, unknown ones to ``<store_dir>/unknown_lines``. ``total`` is
    null for a refused file and 0 for one without order lines.
    """
    listed = catalog.groupBy(F.col("product_name").alias("ProductName")).agg(F.max(F.struct("product_id", "unit_price")).alias("listed"))
    lines = load.order_lines(["ProductName", "QuantityOrdered", "OrderDate"], keep=["name_key"])
    lines = lines.join(listed, "ProductName", "left").select("*", "listed.product_id", "listed.unit_price").drop("listed")
    found = lines.groupBy("file_name").agg(
        F.count("*").alias("order_lines"),
        F.count_if(F.col("product_id").isNull()).alias("unknown_lines"),
        F.sum(F.col("unit_price") * F.col("QuantityOrdered")).alias("total"),
    )
    files = load.lines.select("file_name").distinct().join(found, "file_name", "left").fillna(0, ["order_lines", "unknown_lines"])
    refused = F.col("unknown_lines") > 0
    result = stage_table(
        files.select(
            "file_name",
            F.when(refused, "refused").otherwise("loaded").alias("status"),
            "order_lines",
            "unknown_lines",
            F.when(~refused, F.coalesce("total", F.lit(0))).cast("decimal(38,2)").alias("total"),
        ),
        "strict-load",
    )
    lines.where("product_id IS NULL").select("file_name", "line_no", "position", "ProductName").write.parquet(f"{store_dir}/unknown_lines")
    kept = lines.join(result.where("status = 'refused'").select("file_name"), "file_name", "left_anti")
    kept.write.parquet(f"{store_dir}/order_lines")
    return result


def list_price_audit(load: ExportLoad, catalog: DataFrame) -> DataFrame:
    """Order lines charged at another price than the catalog's on their date, and what that comes to.

    The catalog row in force is the one listed last, then the one with the highest id. Lines are
    summed per product, price and day before the catalog is looked up.
    """
    day = ["ProductName", "charged_price", "OrderDate"]
    lines = load.order_lines(["ProductName", "ProductUnitPrice", "QuantityOrdered", "OrderDate"])
    sold = lines.withColumnRenamed("ProductUnitPrice", "charged_price").groupBy(*day).agg(
        F.count("*").alias("order_lines"), F.sum("QuantityOrdered").alias("quantity")
    )
    row = F.struct("listed_on", "product_id", "unit_price")
    in_force = F.col("OrderDate").between(F.col("listed_on"), F.coalesce("discontinued_on", "OrderDate"))
    known = catalog.withColumnRenamed("product_name", "ProductName")
    priced = sold.join(known, "ProductName", "left").groupBy(*day, "order_lines", "quantity").agg(
        F.max(F.when(in_force, row))["unit_price"].alias("list_price"), (F.count("product_id") > 0).alias("named")
    )
    over = F.col("charged_price") - F.col("list_price")
    status = F.when(~F.col("named"), "unknown").when(over.isNull(), "unlisted").when(over > 0, "over").otherwise("under")
    return (
        priced.where(over.isNull() | (over != 0))
        .groupBy("ProductName", "charged_price", "list_price", status.alias("status"))
        .agg(
            F.sum("order_lines").alias("order_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum(over * F.col("quantity")).cast("decimal(38,2)").alias("difference"),
        )
    )

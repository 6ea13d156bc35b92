"""The sales model read back from the six published tables, for reports that need no export."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_amount
from ledgerloom.functions.text import full_name
from ledgerloom.operators.keys import key_map
from ledgerloom.session import stage_table


class PublishedSales:
    """What the reports read of an ``ExportLoad``, taken from the normalized ``tables`` by their ids."""

    arrival_order = ["OrderID"]

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    @cached_property
    def map_customer(self) -> DataFrame:
        name = full_name(F.col("FirstName"), F.col("LastName"))
        return key_map(self.tables["Customer"].select(name.alias("Name"), "CustomerID"), "Name", "CustomerID")

    @cached_property
    def customer_attributes(self) -> DataFrame:
        """name_key -> CustomerID and that customer's row with its country and region."""
        places = self.tables["Country"].join(self.tables["Region"], "RegionID").select("CountryID", "Country", "Region")
        customers = self.tables["Customer"].join(places, "CountryID").drop("CountryID")
        return stage_table(self.map_customer.withColumnRenamed("Name", "name_key").join(customers, "CustomerID"), "customers")

    @cached_property
    def customer_resolution(self) -> DataFrame:
        return self.customer_attributes.drop("CustomerID")

    @cached_property
    def customer_ids(self) -> DataFrame:
        return self.customer_attributes.select("name_key", "CustomerID")

    def order_lines(self, fields: list[str], keep: list[str] | None = None) -> DataFrame:
        """One row per order line with fields of OrderDetail and of its customer."""
        lines = self.tables["OrderDetail"].join(self.customer_ids, "CustomerID")
        return lines.select("OrderID", *(keep or []), *fields)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """One priced row per order line, with its exact ``amount``."""
        categories = self.tables["ProductCategory"].select("ProductCategoryID", "ProductCategory")
        products = stage_table(self.tables["Product"].join(categories, "ProductCategoryID").drop("ProductCategoryID"), "products")
        lines = self.order_lines(["ProductID", "OrderDate", "QuantityOrdered"], keep=["name_key"]).join(products, "ProductID")
        price = F.col("ProductUnitPrice").cast("decimal(12,2)")
        return lines.withColumn("ProductUnitPrice", price).withColumn("amount", line_amount(price, F.col("QuantityOrdered"))).drop("ProductID")

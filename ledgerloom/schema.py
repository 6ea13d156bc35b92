"""Declared schemas of the raw inputs and of the six normalized tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven positional fields of a packed export line, in file order.
EXPORT_FIELDS = [
    "Name",
    "Address",
    "City",
    "Country",
    "Region",
    "ProductName",
    "ProductCategory",
    "ProductCategoryDescription",
    "ProductUnitPrice",
    "QuantityOrdered",
    "OrderDate",
]
SCALAR_FIELDS = EXPORT_FIELDS[:5]
LIST_FIELDS = EXPORT_FIELDS[5:]

LIST_SEPARATOR = ";"
FIELD_SEPARATOR = "\t"

PRICE_TYPE = T.DecimalType(12, 2)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

EXPORT_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("store_code", T.StringType(), False),
        T.StructField("period_start", T.DateType(), False),
        T.StructField("period_end", T.DateType(), False),
        T.StructField("exported_at", T.TimestampNTZType(), False),
        T.StructField("delivery_attempt", T.IntegerType(), False),
        T.StructField("declared_lines", T.LongType(), True),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField("unit_price", PRICE_TYPE, False),
        T.StructField("category", T.StringType(), False),
        T.StructField("category_description", T.StringType(), False),
        T.StructField("listed_on", T.DateType(), False),
        T.StructField("discontinued_on", T.DateType(), True),
    ]
)

REGION_SCHEMA = T.StructType(
    [T.StructField("RegionID", T.LongType(), False), T.StructField("Region", T.StringType(), False)]
)
COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("CountryID", T.LongType(), False),
        T.StructField("Country", T.StringType(), False),
        T.StructField("RegionID", T.LongType(), False),
    ]
)
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType(), False),
        T.StructField("FirstName", T.StringType(), False),
        T.StructField("LastName", T.StringType(), False),
        T.StructField("Address", T.StringType(), False),
        T.StructField("City", T.StringType(), False),
        T.StructField("CountryID", T.LongType(), False),
    ]
)
PRODUCT_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("ProductCategoryID", T.LongType(), False),
        T.StructField("ProductCategory", T.StringType(), False),
        T.StructField("ProductCategoryDescription", T.StringType(), False),
    ]
)
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("ProductID", T.LongType(), False),
        T.StructField("ProductName", T.StringType(), False),
        T.StructField("ProductUnitPrice", PRICE_TYPE, False),
        T.StructField("ProductCategoryID", T.LongType(), False),
    ]
)
ORDER_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.LongType(), False),
        T.StructField("CustomerID", T.LongType(), False),
        T.StructField("ProductID", T.LongType(), False),
        T.StructField("OrderDate", T.DateType(), False),
        T.StructField("QuantityOrdered", T.IntegerType(), False),
    ]
)

# Table name -> (schema, primary key). Order is dependency order: parents first.
NORMALIZED_TABLES = {
    "Region": (REGION_SCHEMA, "RegionID"),
    "Country": (COUNTRY_SCHEMA, "CountryID"),
    "Customer": (CUSTOMER_SCHEMA, "CustomerID"),
    "ProductCategory": (PRODUCT_CATEGORY_SCHEMA, "ProductCategoryID"),
    "Product": (PRODUCT_SCHEMA, "ProductID"),
    "OrderDetail": (ORDER_DETAIL_SCHEMA, "OrderID"),
}

# Child table, foreign key column, parent table.
FOREIGN_KEYS = [
    ("Country", "RegionID", "Region"),
    ("Customer", "CountryID", "Country"),
    ("Product", "ProductCategoryID", "ProductCategory"),
    ("OrderDetail", "CustomerID", "Customer"),
    ("OrderDetail", "ProductID", "Product"),
]

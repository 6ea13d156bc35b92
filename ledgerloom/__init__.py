"""ledgerloom: normalize packed sales exports into relational tables and report on them with Spark.

The package turns tab-separated customer exports, whose order history is packed into
parallel ``;`` lists, into six normalized tables (Region, Country, Customer,
ProductCategory, Product, OrderDetail) and runs sales reports over them. Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

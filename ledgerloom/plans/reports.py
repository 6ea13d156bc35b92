"""The sales reports over the normalized model.

Every report aggregates the priced order lines (``ExportLoad.sales_lines``) at the finest
grain it needs, keyed by the customer's lookup name, before attaching customer, country and
region attributes. A lookup name maps to exactly one CustomerID, so grouping by name is
grouping by the id order lines resolve to, and the join that adds ids or attributes runs on
aggregated rows only. Amounts are exact decimals; rounding (half away from zero) happens
once, on the final sums, unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_year, month_name, quarter_label
from ledgerloom.functions.money import rounded
from ledgerloom.operators.ranking import rank_desc
from ledgerloom.plans.load import ExportLoad


def _geography_totals(load: ExportLoad, *keys: str) -> DataFrame:
    """Exact sums per customer name, then per ``keys`` of the customer's resolved geography."""
    per_name = load.sales_lines.groupBy("name_key").agg(F.sum("amount").alias("_exact"))
    placed = per_name.join(load.customer_resolution.select("name_key", "Country", "Region"), "name_key")
    return placed.groupBy(*keys).agg(F.sum("_exact").alias("_exact"))


def sales_by_customer(load: ExportLoad) -> DataFrame:
    """Total per customer name, largest first (ties by name)."""
    totals = load.sales_lines.groupBy("name_key").agg(F.sum("amount").alias("_exact"))
    return totals.select(F.col("name_key").alias("Name"), rounded(F.col("_exact"), 2).alias("Total")).orderBy(
        F.desc("Total"), F.asc("Name")
    )


def sales_by_region(load: ExportLoad) -> DataFrame:
    """Total per region of the customers' countries, largest first."""
    per_region = _geography_totals(load, "Region")
    return per_region.select("Region", rounded(F.col("_exact"), 2).alias("Total")).orderBy(F.desc("Total"), F.asc("Region"))


def sales_by_country(load: ExportLoad) -> DataFrame:
    """Total per country name rounded to whole units, largest first."""
    per_country = _geography_totals(load, "Country")
    return per_country.select("Country", rounded(F.col("_exact"), 0).alias("CountryTotal")).orderBy(
        F.desc("CountryTotal"), F.asc("Country")
    )


def country_rank_in_region(load: ExportLoad) -> DataFrame:
    """Each (region, country) total, rounded to units and ranked inside the region (ties share)."""
    per_pair = _geography_totals(load, "Region", "Country")
    totals = per_pair.select("Region", "Country", rounded(F.col("_exact"), 0).alias("CountryTotal"))
    ranked = totals.withColumn("CountryRegionalRank", rank_desc(["Region"], "CountryTotal"))
    return ranked.orderBy("Region", "CountryRegionalRank", "Country")


def top_country_per_region(load: ExportLoad) -> DataFrame:
    """The rank-1 rows of ``country_rank_in_region``; ties for first all appear."""
    return country_rank_in_region(load).where(F.col("CountryRegionalRank") == 1).orderBy("Region", "Country")


def customer_quarterly_sales(load: ExportLoad) -> DataFrame:
    """Total per customer per calendar quarter, rounded to units."""
    lines = load.sales_lines.select(
        "name_key", quarter_label(F.col("OrderDate")).alias("Quarter"), calendar_year(F.col("OrderDate")).alias("Year"), "amount"
    )
    grouped = lines.groupBy("name_key", "Year", "Quarter").agg(F.sum("amount").alias("_exact"))
    return (
        grouped.join(load.customer_ids, "name_key")
        .select("Quarter", "Year", "CustomerID", rounded(F.col("_exact"), 0).alias("Total"))
        .orderBy("Year", "Quarter", "CustomerID")
    )


def top_customers_per_quarter(load: ExportLoad, k: int = 5) -> DataFrame:
    """The ``k`` best customers of each quarter by rounded total; ties at the edge are kept."""
    quarterly = customer_quarterly_sales(load)
    ranked = quarterly.withColumn("CustomerRank", rank_desc(["Year", "Quarter"], "Total"))
    return ranked.where(F.col("CustomerRank") <= k).orderBy("Year", "Quarter", "CustomerRank", "CustomerID")


def monthly_sales_rank(load: ExportLoad) -> DataFrame:
    """Per month name over all years: sum of line amounts each rounded to units first, ranked.

    The global rank runs over at most twelve aggregated rows.
    """
    lines = load.sales_lines.select(month_name(F.col("OrderDate")).alias("Month"), F.round("amount", 0).alias("_line"))
    per_month = lines.groupBy("Month").agg(F.sum("_line").cast("double").alias("Total"))
    ranked = per_month.withColumn("TotalRank", rank_desc([], "Total"))
    return ranked.orderBy("TotalRank", "Month")


def customer_order_dates(load: ExportLoad) -> DataFrame:
    """Distinct (name_key, OrderDate) pairs of the fact; partial aggregation absorbs hot customers."""
    return load.order_lines(["OrderDate"], keep=["name_key"]).select("name_key", "OrderDate").distinct()


def consecutive_gaps(dates: DataFrame, key: str = "name_key") -> DataFrame:
    """Each distinct order date with the customer's previous distinct order date and the gap in days.

    The window is partitioned by customer over distinct dates, so a hot customer contributes at
    most one row per calendar day.
    """
    w = Window.partitionBy(key).orderBy("OrderDate")
    return dates.withColumn("PreviousOrderDate", F.lag("OrderDate").over(w)).withColumn(
        "gap", F.datediff("OrderDate", "PreviousOrderDate")
    )


def max_days_without_order(load: ExportLoad) -> DataFrame:
    """Each customer's longest gap between consecutive order dates; the earliest on ties."""
    gaps = consecutive_gaps(customer_order_dates(load))
    best = gaps.groupBy("name_key").agg(
        F.min_by(
            F.struct("OrderDate", "PreviousOrderDate", "gap"),
            F.when(F.col("gap").isNotNull(), F.struct((-F.col("gap")).alias("g"), F.col("OrderDate").alias("d"))),
        ).alias("best"),
        F.min("OrderDate").alias("_only"),
    )
    picked = best.select(
        "name_key",
        F.coalesce(F.col("best.OrderDate"), F.col("_only")).alias("OrderDate"),
        F.col("best.PreviousOrderDate").alias("PreviousOrderDate"),
        F.col("best.gap").cast("double").alias("MaxDaysWithoutOrder"),
    )
    return (
        picked.join(load.customer_attributes, "name_key")
        .select("CustomerID", "FirstName", "LastName", "Country", "OrderDate", "PreviousOrderDate", "MaxDaysWithoutOrder")
        .orderBy(F.desc_nulls_last("MaxDaysWithoutOrder"), F.desc("CustomerID"))
    )


def default_customer_name(load: ExportLoad) -> DataFrame:
    """One-row frame holding the lookup name of CustomerID 1 (the default report argument)."""
    return load.map_customer.where(F.col("CustomerID") == 1).select("Name")


def customer_order_lines(load: ExportLoad, customer_name: str) -> DataFrame:
    """Every fact row of one named customer in arrival (OrderID) order, with line totals."""
    mine = load.sales_lines.where(F.col("name_key") == F.lit(customer_name))
    return mine.select(
        F.lit(customer_name).alias("Name"),
        "ProductName",
        "OrderDate",
        F.col("ProductUnitPrice").cast("double").alias("ProductUnitPrice"),
        "QuantityOrdered",
        rounded(F.col("amount"), 2).alias("Total"),
        *load.arrival_order,
    ).orderBy(*load.arrival_order).drop(*load.arrival_order)


def customer_total(load: ExportLoad, customer_name: str) -> DataFrame:
    """One customer's exact total rounded to cents; no row for an unknown name or no orders."""
    mine = load.sales_lines.where(F.col("name_key") == F.lit(customer_name))
    return mine.groupBy("name_key").agg(F.sum("amount").alias("_exact")).select(
        F.lit(customer_name).alias("Name"), rounded(F.col("_exact"), 2).alias("Total")
    )


# The reports that take no parameter, by name, in the order they are refreshed.
PARAMETERLESS_REPORTS = {
    "sales_by_customer": sales_by_customer,
    "sales_by_region": sales_by_region,
    "sales_by_country": sales_by_country,
    "country_rank_in_region": country_rank_in_region,
    "top_country_per_region": top_country_per_region,
    "customer_quarterly_sales": customer_quarterly_sales,
    "top_customers_per_quarter": top_customers_per_quarter,
    "monthly_sales_rank": monthly_sales_rank,
    "max_days_without_order": max_days_without_order,
}

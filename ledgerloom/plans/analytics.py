"""Sales analytics over the fact: categories, products, calendars, cohorts and customer value.

Like the reports, each job aggregates the priced order lines by customer lookup name or by
product name first and attaches CustomerID or ProductID to the aggregated rows, since both
names map one-to-one to the ids the fact resolves them to. Windows are partitioned by a
customer, a category or a region, except where the rows are bounded by the calendar or by
the product list (noted per job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_year, quarter_index
from ledgerloom.functions.money import rounded
from ledgerloom.operators.ranking import rank_desc
from ledgerloom.plans.load import ExportLoad
from ledgerloom.plans.reports import consecutive_gaps, customer_order_dates


def _with_customer_ids(load: ExportLoad, df: DataFrame) -> DataFrame:
    return df.join(load.customer_ids, "name_key")


def _with_product_ids(load: ExportLoad, df: DataFrame) -> DataFrame:
    return df.join(load.map_product, "ProductName")


def sales_by_category(load: ExportLoad) -> DataFrame:
    """Order lines, quantity and total per product category."""
    grouped = load.sales_lines.groupBy("ProductCategory").agg(
        F.count("*").alias("order_lines"),
        F.sum("QuantityOrdered").cast("long").alias("quantity"),
        F.sum("amount").alias("_exact"),
    )
    return grouped.select("ProductCategory", "order_lines", "quantity", rounded(F.col("_exact"), 2).alias("Total")).orderBy(
        F.desc("Total"), "ProductCategory"
    )


def _product_totals(load: ExportLoad) -> DataFrame:
    per_name = load.sales_lines.groupBy("ProductName", "ProductCategory").agg(
        F.sum("QuantityOrdered").cast("long").alias("quantity"), F.sum("amount").alias("_exact")
    )
    return _with_product_ids(load, per_name)


def product_sales_rank(load: ExportLoad) -> DataFrame:
    """Sales per product with a global rank on the exact total (ties share a rank).

    The rank window is global, over one row per product name: bounded by the product list.
    """
    totals = _product_totals(load)
    ranked = totals.withColumn("SalesRank", rank_desc([], "_exact"))
    return ranked.select(
        "ProductID", "ProductName", "quantity", rounded(F.col("_exact"), 2).alias("Total"), "SalesRank"
    ).orderBy("SalesRank", "ProductID")


def top_products_per_category(load: ExportLoad, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category by exact total, ties at the edge kept."""
    totals = _product_totals(load)
    ranked = totals.withColumn("CategoryRank", rank_desc(["ProductCategory"], "_exact")).where(F.col("CategoryRank") <= k)
    return ranked.select(
        "ProductCategory", "ProductID", "ProductName", rounded(F.col("_exact"), 2).alias("Total"), "CategoryRank"
    ).orderBy("ProductCategory", "CategoryRank", "ProductID")


def monthly_revenue_by_year(load: ExportLoad) -> DataFrame:
    """Order lines, distinct customers and total per calendar (year, month)."""
    lines = load.sales_lines.select(
        calendar_year(F.col("OrderDate")).alias("Year"), F.month("OrderDate").alias("Month"), "name_key", "amount"
    )
    grouped = lines.groupBy("Year", "Month").agg(
        F.count("*").alias("order_lines"), F.countDistinct("name_key").alias("customers"), F.sum("amount").alias("_exact")
    )
    return grouped.select("Year", "Month", "order_lines", "customers", rounded(F.col("_exact"), 2).alias("Total")).orderBy(
        "Year", "Month"
    )


def _region_country_totals(load: ExportLoad) -> DataFrame:
    per_name = load.sales_lines.groupBy("name_key").agg(F.sum("amount").alias("_exact"))
    placed = per_name.join(load.customer_resolution.select("name_key", "Country", "Region"), "name_key")
    return placed.groupBy("Region", "Country").agg(F.sum("_exact").alias("_exact"))


def sales_rollup_region_country(load: ExportLoad) -> DataFrame:
    """Country totals, region subtotals and the grand total, as one rollup."""
    pairs = _region_country_totals(load)
    rolled = pairs.rollup("Region", "Country").agg(F.sum("_exact").alias("_exact"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 1, "region").otherwise("all")
    return rolled.select(level.alias("level"), "Region", "Country", rounded(F.col("_exact"), 2).alias("Total")).orderBy(
        F.col("_gid").desc(), "Region", "Country"
    )


def customer_lifetime_summary(load: ExportLoad) -> DataFrame:
    """Per customer: first and last order dates, distinct order days, lines, quantity, total."""
    grouped = load.sales_lines.groupBy("name_key").agg(
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
        F.countDistinct("OrderDate").alias("order_days"),
        F.count("*").alias("order_lines"),
        F.sum("QuantityOrdered").cast("long").alias("quantity"),
        F.sum("amount").alias("_exact"),
    )
    return _with_customer_ids(load, grouped).select(
        "CustomerID",
        F.col("name_key").alias("Name"),
        "first_order_date",
        "last_order_date",
        "order_days",
        "order_lines",
        "quantity",
        rounded(F.col("_exact"), 2).alias("Total"),
    ).orderBy("CustomerID")


def customer_running_total(load: ExportLoad) -> DataFrame:
    """Each customer's daily total and cumulative total to date.

    The running window is partitioned by customer over one row per order day, so the shared
    guest account contributes at most one row per calendar day.
    """
    daily = load.sales_lines.groupBy("name_key", "OrderDate").agg(F.sum("amount").alias("_day"))
    to_date = Window.partitionBy("name_key").orderBy("OrderDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("_run", F.sum("_day").over(to_date))
    return _with_customer_ids(load, running).select(
        "CustomerID", "OrderDate", rounded(F.col("_day"), 2).alias("day_total"), rounded(F.col("_run"), 2).alias("running_total")
    ).orderBy("CustomerID", "OrderDate")


def cohort_retention(load: ExportLoad) -> DataFrame:
    """Customers by quarter of first order, and how many are active in each later quarter."""
    quarters = customer_order_dates(load).select("name_key", quarter_index(F.col("OrderDate")).alias("q")).distinct()
    first = quarters.groupBy("name_key").agg(F.min("q").alias("cohort_q"))
    active = quarters.join(first, "name_key").select("name_key", "cohort_q", (F.col("q") - F.col("cohort_q")).cast("int").alias("quarter_offset"))
    sizes = first.groupBy("cohort_q").agg(F.count("*").alias("cohort_size"))
    counts = active.groupBy("cohort_q", "quarter_offset").agg(F.count("*").alias("active_customers"))
    label = F.concat((F.floor(F.col("cohort_q") / 4)).cast("string"), F.lit("-Q"), (F.col("cohort_q") % 4 + 1).cast("string"))
    return counts.join(sizes, "cohort_q").select(
        label.alias("cohort"), "quarter_offset", "active_customers", "cohort_size"
    ).orderBy("cohort", "quarter_offset")


def customer_rfm(load: ExportLoad) -> DataFrame:
    """Recency in days before the fact's last date, distinct order days and total per customer."""
    reference = load.last_order_date
    grouped = load.sales_lines.groupBy("name_key").agg(
        F.max("OrderDate").alias("_last"), F.countDistinct("OrderDate").alias("frequency"), F.sum("amount").alias("_exact")
    )
    return _with_customer_ids(load, grouped).select(
        "CustomerID",
        F.datediff(F.lit(reference), F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        rounded(F.col("_exact"), 2).alias("monetary"),
    ).orderBy("CustomerID")


def order_gap_distribution(load: ExportLoad) -> DataFrame:
    """How often each gap in days between consecutive distinct order dates occurs."""
    gaps = consecutive_gaps(customer_order_dates(load)).where(F.col("gap").isNotNull())
    return gaps.groupBy(F.col("gap").cast("int").alias("gap_days")).agg(
        F.count("*").alias("gaps"), F.countDistinct("name_key").alias("customers")
    ).orderBy("gap_days")


def year_over_year_growth(load: ExportLoad) -> DataFrame:
    """Yearly totals per region with the previous year's total and the growth against it, null after a total of 0."""
    per_name_year = load.sales_lines.groupBy("name_key", calendar_year(F.col("OrderDate")).alias("Year")).agg(
        F.sum("amount").alias("_exact")
    )
    placed = per_name_year.join(load.customer_resolution.select("name_key", "Region"), "name_key")
    yearly = placed.groupBy("Region", "Year").agg(F.sum("_exact").alias("_exact"))
    previous = yearly.select("Region", (F.col("Year") + 1).alias("Year"), F.col("_exact").alias("_prev"))
    joined = yearly.join(previous, ["Region", "Year"], "left")
    difference, before = (F.col("_exact") - F.col("_prev")).cast("double"), F.col("_prev").cast("double")
    growth = F.when(before != 0, difference / before)
    return joined.select(
        "Region",
        "Year",
        rounded(F.col("_exact"), 2).alias("Total"),
        rounded(F.col("_prev"), 2).alias("previous_total"),
        growth.alias("growth"),
    ).orderBy("Region", "Year")


def churn_candidates(load: ExportLoad, silent_days: int = 180) -> DataFrame:
    """Customers whose last order is more than ``silent_days`` before the fact's last date."""
    reference = load.last_order_date
    grouped = load.sales_lines.groupBy("name_key").agg(F.max("OrderDate").alias("last_order_date"), F.sum("amount").alias("_exact"))
    silent = grouped.withColumn("days_silent", F.datediff(F.lit(reference), F.col("last_order_date")).cast("int")).where(
        F.col("days_silent") > silent_days
    )
    return _with_customer_ids(load, silent).select(
        "CustomerID", F.col("name_key").alias("Name"), "last_order_date", "days_silent", rounded(F.col("_exact"), 2).alias("Total")
    ).orderBy(F.desc("days_silent"), "CustomerID")


def category_share_by_region(load: ExportLoad) -> DataFrame:
    """Each category's share of its region's exact sales, null in a region whose sales add up to 0."""
    per_name_cat = load.sales_lines.groupBy("name_key", "ProductCategory").agg(F.sum("amount").alias("_exact"))
    placed = per_name_cat.join(load.customer_resolution.select("name_key", "Region"), "name_key")
    cells = placed.groupBy("Region", "ProductCategory").agg(F.sum("_exact").alias("_exact"))
    region_total = F.sum("_exact").over(Window.partitionBy("Region")).cast("double")
    return cells.select(
        "Region",
        "ProductCategory",
        rounded(F.col("_exact"), 2).alias("Total"),
        F.when(region_total != 0, F.col("_exact").cast("double") / region_total).alias("share"),
    ).orderBy("Region", F.desc("share"), "ProductCategory")


def daily_sales_moving_average(load: ExportLoad, days: int = 7) -> DataFrame:
    """Daily totals with a trailing ``days``-day average in which days without sales count as zero.

    The window runs over one row per calendar day with sales, a set bounded by the calendar.
    """
    daily = load.sales_lines.groupBy("OrderDate").agg(F.sum("amount").alias("_day"))
    day_number = F.unix_date(F.col("OrderDate"))
    trailing = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "OrderDate",
        rounded(F.col("_day"), 2).alias("day_total"),
        (F.sum("_day").over(trailing).cast("double") / F.lit(days)).alias("avg_7d"),
    ).orderBy("OrderDate")

"""Customer segments and forecasts built from the fact with Spark's own ML and aggregates.

* Segments: k-means (MLlib) on standardized log recency, frequency and monetary value.
* Revenue forecast: per region, a least-squares trend line over the monthly totals
  (``regr_slope`` / ``regr_intercept`` aggregates), extended ``horizon`` months past the last
  month of the data.
* Next order date: per customer with two or more order days, the last order day plus the mean
  gap between its consecutive order days.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.analytics import customer_rfm
from ledgerloom.plans.load import ExportLoad
from ledgerloom.plans.reports import consecutive_gaps, customer_order_dates
from ledgerloom.session import reliable_checkpoint


def customer_kmeans_segments(load: ExportLoad, k: int = 4, seed: int = 7) -> DataFrame:
    """CustomerID with its segment (0..k-1) and the recency, frequency and monetary features."""
    rfm = customer_rfm(load)
    features = rfm.select(
        "CustomerID",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p("recency_days").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p("monetary").alias("_m"),
    )
    features = reliable_checkpoint(features)
    if features.isEmpty():
        return rfm.select("CustomerID", F.lit(0).alias("segment"), "recency_days", "frequency", "monetary")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "CustomerID", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    ).orderBy("CustomerID")


def monthly_revenue_forecast(load: ExportLoad, horizon: int = 3) -> DataFrame:
    """Per region, the trend-line forecast of the next ``horizon`` calendar months' sales.

    The history runs from a region's first sale to the last month in the data; months without sales count as 0.
    """
    regions = load.customer_resolution.select("name_key", "Region")
    month_index = F.year("OrderDate") * 12 + F.month("OrderDate") - 1
    per_name = load.sales_lines.groupBy("name_key", month_index.alias("m")).agg(F.sum("amount").alias("_exact"))
    monthly = per_name.join(regions, "name_key").groupBy("Region", "m").agg(F.sum("_exact").cast("double").alias("total"))
    monthly = reliable_checkpoint(monthly)
    last_month = monthly.agg(F.max("m")).first()[0] or 0
    spans = monthly.groupBy("Region").agg(F.min("m").alias("first"))
    months = spans.select("Region", F.explode(F.sequence("first", F.lit(last_month))).alias("m"))
    monthly = months.join(monthly, ["Region", "m"], "left").fillna(0.0, ["total"])
    fits = monthly.groupBy("Region").agg(
        F.regr_slope("total", "m").alias("slope"),
        F.regr_intercept("total", "m").alias("intercept"),
        F.avg("total").alias("mean"),
        F.count("*").alias("history_months"),
    )
    ahead = fits.select("*", F.explode(F.sequence(F.lit(last_month + 1), F.lit(last_month + horizon))).alias("m"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("m"), F.col("mean"))
    return ahead.select(
        "Region",
        F.floor(F.col("m") / 12).cast("long").alias("Year"),
        (F.col("m") % 12 + 1).cast("int").alias("Month"),
        F.round(F.greatest(trend, F.lit(0.0)), 2).alias("forecast_total"),
        "history_months",
    ).orderBy("Region", "Year", "Month")


def next_order_date_prediction(load: ExportLoad) -> DataFrame:
    """Per active customer with at least two order days: last order day plus its mean gap in days.

    A customer is active while that day lies after the last date in the data.
    """
    gaps = consecutive_gaps(customer_order_dates(load))
    stats = gaps.groupBy("name_key").agg(
        F.max("OrderDate").alias("last_order_date"), F.avg("gap").alias("mean_gap_days"), F.count("gap").alias("gaps")
    ).where(F.col("gaps") >= 1)
    predicted = F.date_add(F.col("last_order_date"), F.round("mean_gap_days").cast("int"))
    active = stats.where(predicted > F.lit(load.last_order_date))
    return active.join(load.customer_ids, "name_key").select(
        "CustomerID", "last_order_date", F.round("mean_gap_days", 2).alias("mean_gap_days"), predicted.alias("predicted_next_order_date")
    ).orderBy("CustomerID")

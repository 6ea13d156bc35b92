"""The past as it was: customer addresses by week, and monthly sales as later month ends knew them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_amount
from ledgerloom.plans.corrections import first_delivery
from ledgerloom.plans.load import ExportLoad, unnest_accepted
from ledgerloom.session import stage_table


def customer_history(load: ExportLoad, manifest: DataFrame) -> DataFrame:
    """One row per customer name and stretch of weeks in which its address stayed the same.

    A week is the ``period_start`` of the file that holds the line; files that the manifest lacks are
    left out. Of several lines for a name and week, the last in (file_name, line_no) order counts.
    Weeks without the name don't end a stretch. A version holds until the next one begins, so
    order lines join to it by name and ``valid_from <= week`` and ``week <= valid_to``, or null.
    """
    place = ["Address", "City", "Country", "Region"]
    weeks = manifest.groupBy("file_name").agg(F.min("period_start").alias("week"))
    weekly = load.accepted.join(weeks, "file_name").groupBy(F.col("name_key").alias("Name"), "week").agg(
        F.max_by(F.struct(*place), F.struct("file_name", "line_no")).alias("place")
    )
    by_time = Window.partitionBy("Name").orderBy("week")
    moved = weekly.withColumn("before", F.lag("place").over(by_time)).where(~F.col("place").eqNullSafe(F.col("before")))
    return moved.select(
        "Name",
        F.row_number().over(by_time).cast("long").alias("version"),
        "place.*",
        F.col("week").alias("valid_from"),
        F.date_sub(F.lead("week").over(by_time), 1).alias("valid_to"),
    )


def sales_as_known(load: ExportLoad, manifest: DataFrame) -> DataFrame:
    """Sales of each month as they were known at the end of every month since the first delivery.

    A file counts from its first export date on, until its re-delivery (``X_r2.tsv`` for ``X.tsv``) is known.
    Order lines are summed per file and month first; what then moves are changes of a month's total, one
    per month end at which a file came or was replaced.
    """
    known = manifest.groupBy("file_name").agg(F.trunc(F.to_date(F.min("exported_at")), "month").alias("known"))
    replaced = known.select(first_delivery(F.col("file_name")).alias("file_name"), F.col("known").alias("replaced"))
    files = load.lines.select("file_name").distinct().join(known, "file_name").join(replaced, "file_name", "left")
    files = stage_table(files, "known-files")
    after_last = F.add_months(F.lit(files.agg(F.max("known")).first()[0]).cast("date"), 1)

    lines = unnest_accepted(load.accepted_raw, ["ProductUnitPrice", "QuantityOrdered", "OrderDate"])
    sold = lines.groupBy("file_name", F.trunc("OrderDate", "month").alias("month_start")).agg(
        F.sum(line_amount(F.col("ProductUnitPrice"), F.col("QuantityOrdered"))).cast("decimal(38,2)").alias("total"),
        F.count("*").alias("order_lines"),
    )
    counted = sold.join(files, "file_name").where("replaced IS NULL OR replaced > known")
    came = F.struct(F.col("known").alias("month"), "total", "order_lines")
    went = F.struct(F.col("replaced").alias("month"), (-F.col("total")).alias("total"), (-F.col("order_lines")).alias("order_lines"))
    changes = counted.select("month_start", F.inline(F.array(came, went))).where(F.col("month") < after_last)
    steps = changes.groupBy("month_start", "month").agg(F.sum("total").alias("total"), F.sum("order_lines").alias("order_lines"))

    by_time = Window.partitionBy("month_start").orderBy("month")
    until = F.add_months(F.coalesce(F.lead("month").over(by_time), after_last), -1)
    levels = steps.select(
        "month_start",
        F.sum("total").over(by_time).cast("decimal(38,2)").alias("total"),
        F.sum("order_lines").over(by_time).alias("order_lines"),
        F.sequence("month", until, F.expr("INTERVAL 1 MONTH")).alias("months"),
    )
    rows = levels.where("order_lines > 0").select("month_start", F.explode("months").alias("month"), "total", "order_lines")
    follows = F.lag("month").over(by_time) == F.add_months("month", -1)
    change = F.col("total") - F.when(follows, F.lag("total").over(by_time)).otherwise(0)
    return rows.select("month_start", F.last_day("month").alias("as_of"), "total", "order_lines", change.cast("decimal(38,2)").alias("change"))

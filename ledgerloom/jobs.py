"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``export_lines.parquet`` (and, for jobs that need them,
``export_manifest.parquet`` and ``product_catalog.parquet``). Each job returns a DataFrame;
jobs that store tables take an output folder as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import (
    analytics,
    catalog_checks,
    corrections,
    export_files,
    forecasting,
    history,
    incremental,
    incremental_compare,
    mining,
    name_correction,
    publish,
    quality,
    reconcile,
    recovery,
    reports,
)
from ledgerloom.plans.load import ExportLoad
from ledgerloom.session import ensure_checkpoint_dir
from ledgerloom.sources import tables
from ledgerloom.sources.exports import read_export_lines, read_export_manifest, read_product_catalog, read_tsv_exports


def export_lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/export_lines.parquet"


def manifest_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/export_manifest.parquet"


def catalog_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/product_catalog.parquet"


def load_exports(spark: SparkSession, data_dir: str, **stored: bool) -> ExportLoad:
    """The load of the folder's exports; ``stored`` says what to keep of them (see ``ExportLoad``).

    By default their lists stay packed: a report splits the few lists that it reads in less time than
    it takes to write all order lines.
    """
    return ExportLoad(read_export_lines(spark, export_lines_path(data_dir)), **(stored or {"packed": True}))


def redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of corrected files that are still to take the place of earlier ones."""
    return read_export_lines(spark, f"{data_dir.rstrip('/')}/export_redeliveries.parquet")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_manifest(spark, manifest_path(data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_product_catalog(spark, catalog_path(data_dir))


# --------------------------------------------------------------------------- parsing & load
def scan_packed_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).parsed


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).rejects


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir, customers_only=True).dim_region


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir, customers_only=True).dim_country


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir, customers_only=True).dim_customer


def dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).dim_product_category


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).dim_product


def fact_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir, in_order=True).fact_order_detail


def map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir, customers_only=True).map_region


def map_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir, customers_only=True).map_country


def map_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir, customers_only=True).map_customer


def map_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).map_product_category


def map_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).map_product


def first_order_lines(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` order lines in arrival order (a spot-check limit, the point of the job)."""
    return load_exports(spark, data_dir, packed=True).first_order_details(n).orderBy("OrderID")


# ----------------------------------------------------------------------------------- reports
def _default_name(load: ExportLoad) -> str:
    row = reports.default_customer_name(load).first()
    return row["Name"] if row else ""


def customer_order_lines(spark: SparkSession, data_dir: str, customer_name: str | None = None) -> DataFrame:
    load = load_exports(spark, data_dir, packed=True)
    name = customer_name if customer_name is not None else _default_name(load)
    return reports.customer_order_lines(load, name)


def customer_total(spark: SparkSession, data_dir: str, customer_name: str | None = None) -> DataFrame:
    load = load_exports(spark, data_dir, packed=True)
    name = customer_name if customer_name is not None else _default_name(load)
    return reports.customer_total(load, name)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_customer(load_exports(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_region(load_exports(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_country(load_exports(spark, data_dir))


def country_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_rank_in_region(load_exports(spark, data_dir))


def top_country_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_country_per_region(load_exports(spark, data_dir))


def customer_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_quarterly_sales(load_exports(spark, data_dir))


def top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_per_quarter(load_exports(spark, data_dir))


def monthly_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_rank(load_exports(spark, data_dir))


def max_days_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.max_days_without_order(load_exports(spark, data_dir))


# --------------------------------------------------------------------------------- analytics
def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_by_category(load_exports(spark, data_dir))


def product_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_sales_rank(load_exports(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_per_category(load_exports(spark, data_dir))


def monthly_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_revenue_by_year(load_exports(spark, data_dir))


def sales_rollup_region_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_rollup_region_country(load_exports(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_lifetime_summary(load_exports(spark, data_dir))


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_running_total(load_exports(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(load_exports(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_rfm(load_exports(spark, data_dir))


def order_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_gap_distribution(load_exports(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_over_year_growth(load_exports(spark, data_dir))


def churn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.churn_candidates(load_exports(spark, data_dir))


def category_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_share_by_region(load_exports(spark, data_dir))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_sales_moving_average(load_exports(spark, data_dir))


# ------------------------------------------------------------------------------ data quality
def duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_natural_keys(load_exports(spark, data_dir))


def unreferenced_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unreferenced_dimension_rows(load_exports(spark, data_dir))


def empty_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.empty_export_fields(load_exports(spark, data_dir))


def unknown_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_product_lines(load_exports(spark, data_dir), catalog(spark, data_dir))


def catalog_vs_sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_vs_sold_products(load_exports(spark, data_dir), catalog(spark, data_dir))


def truncated_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.truncated_order_lists(load_exports(spark, data_dir))


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_order_lines(load_exports(spark, data_dir), manifest(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_change_history(load_exports(spark, data_dir))


def validate_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_export_manifest(load_exports(spark, data_dir), manifest(spark, data_dir))


def export_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_file_profile(load_exports(spark, data_dir))


def duplicate_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_export_lines(load_exports(spark, data_dir))


# --------------------------------------------------------------------- stored tables and SQL
def default_store_dir(spark: SparkSession) -> str:
    """Where loads publish when no store is given: a folder in the reliable checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerloom-store"


def normalize_export(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return publish.normalize_export(load_exports(spark, data_dir, in_order=True), store_dir or default_store_dir(spark))


def refresh_reports(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return publish.refresh_reports(load_exports(spark, data_dir, in_order=True), store_dir or default_store_dir(spark))


def stored_table_reports(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the six tables of one load, then store every report from those tables alone."""
    store = store_dir or default_store_dir(spark)
    publish.normalize_export(load_exports(spark, data_dir, in_order=True), store)
    return publish.stored_table_reports(spark, store)


def load_tsv_files(spark: SparkSession, tsv_dir: str, store_dir: str | None = None, named_by: str | None = None) -> DataFrame:
    """Publish the six tables of a folder of raw tab-separated export files, and return OrderDetail.

    ``named_by`` names the folder level that holds the file names, if the files themselves don't.
    """
    store = store_dir or f"{default_store_dir(spark)}-tsv-{uuid.uuid4().hex}"
    publish.normalize_export(ExportLoad(read_tsv_exports(spark, tsv_dir, named_by), in_order=True), store)
    return publish.published_tables(spark, store)["OrderDetail"]


# Revenue per region straight from the six stored tables, as a user would write it.
REGION_REVENUE_SQL = """
SELECT r.Region, ROUND(SUM(p.ProductUnitPrice * o.QuantityOrdered), 2) AS Total, COUNT(*) AS order_lines
FROM OrderDetail o
JOIN Product p ON p.ProductID = o.ProductID
JOIN Customer c ON c.CustomerID = o.CustomerID
JOIN Country n ON n.CountryID = c.CountryID
JOIN Region r ON r.RegionID = n.RegionID
GROUP BY r.Region
ORDER BY Total DESC, r.Region
"""


def sql_over_tables(
    spark: SparkSession, data_dir: str, statement: str = REGION_REVENUE_SQL, store_dir: str | None = None
) -> DataFrame:
    """Load and publish the tables, register them under their names, and run ``statement``."""
    store = store_dir or default_store_dir(spark)
    publish.normalize_export(load_exports(spark, data_dir, in_order=True), store)
    return tables.sql_over_tables(spark, publish.published_tables(spark, store), statement)


def scan_csv_table(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Round trip: store the customer sales report as CSV, then read it back typed.

    Customer names may hold commas, apostrophes and non-ASCII letters, so the file exercises
    quoting the way stored result files do.
    """
    path = csv_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerloom-csv-{uuid.uuid4().hex}"
    tables.write_csv(reports.sales_by_customer(load_exports(spark, data_dir)), path)
    return tables.scan_csv_table(spark, path, "Name string, Total double")


def strict_export_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load only the files whose products the catalog all lists; one row per file says what came of it."""
    store = store_dir or f"{default_store_dir(spark)}-strict-{uuid.uuid4().hex}"
    return catalog_checks.strict_load(load_exports(spark, data_dir), catalog(spark, data_dir), store)


def list_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_checks.list_price_audit(load_exports(spark, data_dir), catalog(spark, data_dir))


def recover_order_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every good order line, also those of damaged export lines; one row per order line says what is wrong with it."""
    lines = read_export_lines(spark, export_lines_path(data_dir))
    store = store_dir or f"{default_store_dir(spark)}-recovered-{uuid.uuid4().hex}"
    return recovery.recover_order_lines(recovery.RecoveredLoad(lines, catalog(spark, data_dir)), store)


def correct_product_names(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the order lines under the catalog names that misspelled ones mean, and return the corrections."""
    store = store_dir or f"{default_store_dir(spark)}-renamed-{uuid.uuid4().hex}"
    return name_correction.correct_product_names(load_exports(spark, data_dir), catalog(spark, data_dir), store)


# ------------------------------------------------------------------------------ past states
def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_history(load_exports(spark, data_dir, customers_only=True), manifest(spark, data_dir))


def sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sales_as_known(load_exports(spark, data_dir), manifest(spark, data_dir))


# ------------------------------------------------------------ estimates, samples and mining
def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.approx_distinct_customers_by_month(load_exports(spark, data_dir))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.approx_line_amount_quantiles(load_exports(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.heavy_hitter_products(load_exports(spark, data_dir))


def sample_order_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return mining.sample_order_lines(load_exports(spark, data_dir, in_order=True), fraction, seed)


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 20) -> DataFrame:
    return mining.basket_pairs(load_exports(spark, data_dir), min_baskets)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    return mining.frequent_itemsets(load_exports(spark, data_dir), min_support)


def customer_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.customer_entity_resolution(load_exports(spark, data_dir, customers_only=True))


# -------------------------------------------------------------------------- incremental load
def append_export_batches(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply every export file, in ascending name order, to a store, and return its OrderDetail.

    The store is new unless ``store_dir`` names one; a file that it already holds is refused.
    """
    store = incremental.IncrementalStore(spark, store_dir or f"{default_store_dir(spark)}-appended-{uuid.uuid4().hex}")
    store.apply(read_export_lines(spark, export_lines_path(data_dir)))
    return store.table("OrderDetail")


def _resumable_store_dir(spark: SparkSession, lines: DataFrame) -> str:
    """A folder in the warehouse that belongs to these very lines, so a later session finds it again."""
    mark = F.xxhash64("file_name", "line_no", "value").cast("decimal(38,0)")
    count, total = lines.agg(F.count("*"), F.coalesce(F.sum(mark), F.lit(0))).first()
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/ledgerloom-resumable/{count}-{int(total) % 2**64:016x}"


def resume_export_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Apply the files in batches to a restartable store; per file, its OrderDetail id range.

    A rerun against the same store skips committed files and redoes an unfinished batch. By default
    every export has a store of its own, which a rerun finds by the content of the export. To add
    new files to earlier ones, name the store.
    """
    lines = read_export_lines(spark, export_lines_path(data_dir))
    store = incremental.IncrementalStore(spark, store_dir or _resumable_store_dir(spark, lines))
    store.apply_pending(lines, batch_bytes)
    return store.log().select("file_name", "order_lines", "first_order_id", "last_order_id").orderBy("file_name")


def compare_full_and_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose resolved product price differs between the full and incremental loads."""
    load = load_exports(spark, data_dir, in_order=True)
    inc = incremental.incremental_tables(load)
    return incremental_compare.price_differences(load.fact_order_detail, load.dim_product, inc["OrderDetail"], inc["Product"])


# --------------------------------------------------------------------- corrected deliveries
def apply_redeliveries(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Put corrected files in the place of their first deliveries, and return OrderDetail as it is then.

    A store that is new, as it is unless ``store_dir`` names one, first takes the full load of the exports.
    """
    store = corrections.CorrectedStore(spark, store_dir or f"{default_store_dir(spark)}-corrected-{uuid.uuid4().hex}")
    if store.log().isEmpty():
        store.start(load_exports(spark, data_dir, in_order=True))
    store.replace(redeliveries(spark, data_dir))
    return store.table("OrderDetail")


def maintain_sales_totals(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Customer, country and region totals after every file, the exports first and then the corrected files."""
    store = corrections.SalesTotals(spark, store_dir or f"{default_store_dir(spark)}-totals-{uuid.uuid4().hex}")
    store.apply(read_export_lines(spark, export_lines_path(data_dir)))
    store.replace(redeliveries(spark, data_dir))
    return store.history()


def publish_clean_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exports in force as clean export files, and return their lines."""
    lines = corrections.current_lines(read_export_lines(spark, export_lines_path(data_dir)), redeliveries(spark, data_dir))
    return export_files.publish_exports(ExportLoad(lines, packed=True), out_dir or f"{default_store_dir(spark)}-exports-{uuid.uuid4().hex}")


def export_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reload_differences(load_exports(spark, data_dir), ExportLoad(redeliveries(spark, data_dir)))


def reconcile_load_with_source(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the six tables of the exports, then list what they no longer give back."""
    store = store_dir or f"{default_store_dir(spark)}-audited-{uuid.uuid4().hex}"
    load = load_exports(spark, data_dir, in_order=True, repeat_fields=True)
    publish.normalize_export(load, store)
    return reconcile.lost_values(load, publish.published_tables(spark, store))


# ------------------------------------------------------------------- segments and forecasts
def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.customer_kmeans_segments(load_exports(spark, data_dir))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.monthly_revenue_forecast(load_exports(spark, data_dir))


def next_order_date_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.next_order_date_prediction(load_exports(spark, data_dir))

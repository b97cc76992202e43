"""Every analysis as a function of (spark, data folder) returning a DataFrame.

Each function reads the folder's tables (through the shared workspace, so
common intermediates are built once per session) and runs the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import approx, cleaning, mailing, net_revenue, offers, quality, reports, restatements, rfm, segmentation
from shopscope.operators.active_base import active_base_monthly as count_active_base
from shopscope.operators.forecast import RepurchaseModel
from shopscope.operators.segment_model import SegmentModel, segment_history, won_back
from shopscope.plans import jobs
from shopscope.functions.time import month_start, ntz_literal
from shopscope.plans.workspace import workspace
from shopscope.session import work_dir
from shopscope.sources import csv_io, landing, star
from shopscope.sources.tables import table_path


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One current, valid row per order."""
    return workspace(spark, folder).clean


def current_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record of each customer."""
    return workspace(spark, folder).current


def standardize_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country spellings with their canonical name and customer counts."""
    return cleaning.standardize_countries(workspace(spark, folder).current)


def reference_date(spark: SparkSession, folder: str) -> DataFrame:
    """The as-of time R: one day after the latest order."""
    return rfm.reference_date(workspace(spark, folder).clean)


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend of every buyer."""
    return workspace(spark, folder).metrics


def rfm_metrics_all(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend of every known customer."""
    return workspace(spark, folder).metrics_all


def rfm_scores_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Quintile scores of every known customer."""
    return workspace(spark, folder).scores_quantile


def rfm_scores_ntile(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-count tile scores of every buyer."""
    return workspace(spark, folder).scores_ntile


def rfm_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best buyers by tile score, then spend."""
    return rfm.top_customers(workspace(spark, folder).scores_ntile, 10)


def rfm_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and spend per RFM cell."""
    return rfm.rfm_cell_counts(workspace(spark, folder).scores_quantile)


def rfm_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and spend per total RFM score 3-15."""
    return rfm.rfm_score_distribution(workspace(spark, folder).scores_quantile)


def non_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Registered customers without a valid order."""
    ws = workspace(spark, folder)
    return rfm.non_buyers(ws.current, ws.clean, ws.ref)


def feature_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of the logged metrics."""
    return segmentation.scaler_table(spark, workspace(spark, folder).scaler)


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised log features per customer."""
    return workspace(spark, folder).features


def kmeans_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic four-cluster K-Means assignment."""
    return workspace(spark, folder).fixed_kmeans.assignment


def cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Centres, sizes and cost of the deterministic K-Means."""
    ws = workspace(spark, folder)
    return segmentation.cluster_centres(ws.features, ws.fixed_kmeans)


def kmeans_best_of_starts(spark: SparkSession, folder: str) -> DataFrame:
    """MLlib K-Means, best of ten seeded starts, refined to a fixed point."""
    return segmentation.kmeans_best_of_starts(workspace(spark, folder).features)


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster size, raw means and value score."""
    return workspace(spark, folder).profiles


def segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Segment name of each cluster, by value score."""
    return workspace(spark, folder).labels


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The processed customer dimension with segments."""
    return workspace(spark, folder).segments


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per cluster and segment."""
    return segmentation.segment_sizes(workspace(spark, folder).segments)


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Segment report with headcount, averages, revenue and shares."""
    return reports.segment_profiles(workspace(spark, folder).segments)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly signup-cohort retention."""
    ws = workspace(spark, folder)
    return reports.cohort_retention(ws.current, ws.clean)


def cohort_retention_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention within each segment."""
    ws = workspace(spark, folder)
    return reports.cohort_retention(ws.segments, ws.clean, by=["customer_segment"])


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Spend of each signup cohort per month since signup."""
    ws = workspace(spark, folder)
    return reports.cohort_revenue(ws.current, ws.clean)


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's top three categories by revenue, ties kept."""
    ws = workspace(spark, folder)
    return reports.category_affinity(ws.clean, ws.segments, 3)


def segment_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Segment by category revenue matrix with shares."""
    ws = workspace(spark, folder)
    return reports.segment_category_matrix(ws.clean, ws.segments)


def at_risk_outreach(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 highest-spending At Risk customers with spend of at least 150."""
    return reports.outreach_list(workspace(spark, folder).segments, "At Risk Customers", 150.0, 50)


def monthly_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and buyers per month and segment."""
    ws = workspace(spark, folder)
    return reports.monthly_segment_revenue(ws.clean, ws.segments)


def purchases_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated before the buyer's signup."""
    ws = workspace(spark, folder)
    return reports.purchases_before_signup(ws.clean, ws.current, ws.hot_customers)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers missing from the customer export."""
    ws = workspace(spark, folder)
    return reports.orphan_transactions(ws.clean, ws.shoppers)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking each declared constraint, before loading."""
    ws = workspace(spark, folder)
    return quality.constraint_audit(ws.purchases, ws.shoppers)


def validate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged raw order versions with reasons, written to a quarantine table."""
    ws = workspace(spark, folder)
    target = work_dir(spark, "purchase-quarantine")
    quality.validate_purchases(ws.purchases, ws.shoppers, ws.hot_customers).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late order rows per load day."""
    return quality.late_arrivals(workspace(spark, folder).purchases)


def shopper_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose exported record changed, with what changed."""
    return quality.shopper_version_history(workspace(spark, folder).shoppers)


def export_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export clean orders as transaction CSV and read the files back."""
    target = work_dir(spark, "raw_transactions_csv")
    csv_io.write_transactions(workspace(spark, folder).clean, target)
    return csv_io.read_transactions(spark, target)


def export_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export current customers as customer CSV and read the files back."""
    target = work_dir(spark, "dim_customers_csv")
    csv_io.write_customers(workspace(spark, folder).current, target)
    return csv_io.read_customers(spark, target)


def write_segments_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer_rfm_segments CSV and read it back with the table's names and types."""
    target = work_dir(spark, "customer_rfm_segments_csv")
    csv_io.write_segments(workspace(spark, folder).segments, target)
    return csv_io.read_segments(spark, target)


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the declared dimension and fact tables; return the loaded fact rows."""
    ws = workspace(spark, folder)
    return star.load_star_schema(spark, ws.segments, ws.clean, work_dir(spark, "star"), ws.hot_customers).fact


def loaded_tables_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star tables and report segments by SQL over what was loaded."""
    ws = workspace(spark, folder)
    loaded = star.load_star_schema(spark, ws.segments, ws.clean, work_dir(spark, "star"), ws.hot_customers)
    return star.segment_report(spark, loaded)


def table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out the loaded star tables by segment and by transaction month."""
    ws = workspace(spark, folder)
    loaded = star.load_star_schema(spark, ws.segments, ws.clean, work_dir(spark, "star"), ws.hot_customers)
    return star.write_layout(spark, loaded.dimension, loaded.fact, work_dir(spark, "layout"))


def country_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per customer country and category, over tables laid out in customer buckets."""
    ws = workspace(spark, folder)
    loaded = star.load_star_schema(spark, ws.segments, ws.clean, work_dir(spark, "star"), ws.hot_customers)
    dimension, fact = star.write_customer_buckets(
        spark, loaded.dimension, loaded.fact, work_dir(spark, "customer_buckets"), ws.hot_customers,
        int(spark.conf.get("spark.sql.shuffle.partitions")))
    return star.category_spend_by_country(dimension, fact, ws.hot_customers)


def _ingest(spark: SparkSession, folder: str, kind: landing.FileKind, label: str) -> DataFrame:
    base = work_dir(spark, f"ingest-{label}")
    return landing.ingest_landed_files(
        spark, table_path(folder, "landing_lines"), kind, f"{base}/staging", f"{base}/quarantine"
    )


def ingest_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of landed transaction files (whole files rejected on any bad line)."""
    return _ingest(spark, folder, landing.TRANSACTION_FILES, "transactions")


def ingest_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of landed customer files (whole files rejected on any bad line)."""
    return _ingest(spark, folder, landing.CUSTOMER_FILES, "customers")


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per month."""
    return approx.approx_active_customers(workspace(spark, folder).clean)


def approx_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quintile edges of the three metrics."""
    return approx.approx_quantile_edges(workspace(spark, folder).metrics_all)


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM quintile scores from approximate edges."""
    return approx.approx_rfm_scores(workspace(spark, folder).metrics_all)


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids holding at least 1% of all orders."""
    return approx.heavy_hitter_customers(workspace(spark, folder).clean)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile order value per category."""
    return approx.approx_order_value_quantiles(workspace(spark, folder).clean)


def segment_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The segmentation run with learned K-Means, written as customer_rfm_segments CSV."""
    base = work_dir(spark, "segmentation-run")
    return jobs.segment_customers(spark, folder, f"{base}/customer_rfm_segments", method="mllib",
                                  sizes_path=f"{base}/segment_sizes")


def report_set_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The five reports written as tables; lists each table with its row count."""
    return jobs.refresh_reports(spark, folder, work_dir(spark, "reports"))


def kpi_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard measure tables; lists each table with its row count."""
    return jobs.refresh_kpis(spark, folder, work_dir(spark, "kpis"))


def daily_segment_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run over landed files; lists each written table with its row count."""
    return jobs.daily_refresh(spark, folder, work_dir(spark, "daily"))


def cohort_retention_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative share of each signup cohort that has bought, by month since signup."""
    ws = workspace(spark, folder)
    last = ws.clean.agg(F.max(month_start(F.col("transaction_date")))).collect()[0][0]
    return reports.cohort_retention_cumulative(ws.current, ws.clean, last)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How customers moved between segments over the last 90 days.

    The whole segmentation is run a second time as of 90 days before the as-of
    time, and the two segmentations are compared customer by customer.
    """
    ws = workspace(spark, folder)
    return reports.segment_migration(ws.quarter_ago.segmented, ws.segmented)


def score_with_saved_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Today's customers in the segments of a model fitted as of 90 days ago, saved and read back."""
    ws = workspace(spark, folder)
    path = work_dir(spark, "segment_model")
    ws.quarter_ago.model.save(spark, path)
    return SegmentModel.load(spark, path).assign(ws.metrics_all).select("customer_id", "kmeans_cluster", "customer_segment")


def segment_history_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Size and lifetime spend of each segment at every past month end, by today's segmentation."""
    ws = workspace(spark, folder)
    return segment_history(ws.model, ws.current, ws.clean, ws.ref)


def winback_results(spark: SparkSession, folder: str) -> DataFrame:
    """Who of the outreach list of 90 days ago bought again within 60 days."""
    ws = workspace(spark, folder)
    return won_back(reports.outreach_list(ws.quarter_ago.segments), ws.clean, ws.quarter_ago.ref)


def monthly_spend_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's spend and orders have moved since the month was closed."""
    return restatements.monthly_spend_restatements(workspace(spark, folder).purchases)


def loyalist_bundle_offers(spark: SparkSession, folder: str) -> DataFrame:
    """For each Loyalist, the category to offer next to one they already buy."""
    ws = workspace(spark, folder)
    return offers.bundle_offers(ws.segments, ws.clean)


def net_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue after discounts and refunds per month and category.

    The adjustments that do not count are kept beside the others, each with its reason.
    """
    ws = workspace(spark, folder)
    path = f"{work_dir(spark, 'order_adjustments')}/judged"
    net_revenue.judge_adjustments(ws.table("order_adjustments"), ws.clean).write.parquet(path)
    return net_revenue.net_revenue_monthly(ws.clean, spark.read.parquet(path))


def active_base_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Active buyers at every month end, with those who came, came back and lapsed."""
    ws = workspace(spark, folder)
    return count_active_base(ws.clean, ws.ref)


def campaign_mailing_list(spark: SparkSession, folder: str) -> DataFrame:
    """One customer per email address that campaigns may write to."""
    ws = workspace(spark, folder)
    return mailing.campaign_mailing_list(ws.current, ws.segments, ws.table("contact_choices"))


def repurchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer is to order within 90 days, learned from the last 90."""
    ws = workspace(spark, folder)
    then = ws.quarter_ago
    since = ws.clean.where(F.col("transaction_date") >= ntz_literal(then.ref))
    return RepurchaseModel.fitted(then.features, then.scaler, since).predict(ws.metrics_all)

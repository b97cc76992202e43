"""End-to-end jobs: segmentation run, report and KPI refreshes, the daily run.

Each job reads a folder of raw tables, writes its tables below a target
folder (replacing earlier output) and returns a small DataFrame that lists
what it wrote (table name, row count, path).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import kpis, reports, rfm, segmentation
from shopscope.operators.activity import customer_activity
from shopscope.operators.skew import hot_keys
from shopscope.plans import upsert
from shopscope.plans.workspace import Workspace
from shopscope.sources import csv_io, landing
from shopscope.sources.tables import read_table, table_path

LOG = logging.getLogger("shopscope.jobs")

REPORTS = ["rfm_top_customers", "segment_profiles", "cohort_retention", "category_affinity", "at_risk_outreach"]


def _written(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    rows = []
    for name, path in entries:
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, path string")


def segment_customers(spark: SparkSession, folder: str, output_csv: str, method: str = "mllib",
                      sizes_path: str | None = None) -> DataFrame:
    """The segmentation run: raw exports to the 15-column customer_rfm_segments CSV.

    Fails when an input table is missing; reads inputs with fixed schemas;
    checkpoints the per-customer metrics before clustering (each K-Means
    iteration reads them again); writes the CSV with a header, replacing the
    target; returns the segmented customers read back from the CSV.  The
    run's report, customers per cluster and segment, is logged and, with
    ``sizes_path``, written as a table.
    """
    for name in ("purchases", "shoppers"):
        read_table(spark, folder, name)
    ws = Workspace(spark, folder, kmeans_method=method)
    segments = ws.segments
    csv_io.write_segments(segments, output_csv)
    sizes = segmentation.segment_sizes(segments).orderBy("kmeans_cluster")
    if sizes_path:
        sizes.write.mode("overwrite").parquet(sizes_path)
    for row in sizes.collect():
        LOG.info("cluster %s: %s (%s customers)", row["kmeans_cluster"], row["customer_segment"], row["customers"])
    return csv_io.read_segments(spark, output_csv)


def report_tables(ws: Workspace) -> dict[str, DataFrame]:
    """The five analysis reports of a workspace."""
    return {
        "rfm_top_customers": rfm.top_customers(ws.scores_ntile, 10),
        "segment_profiles": reports.segment_profiles(ws.segments),
        "cohort_retention": reports.cohort_retention(ws.current, ws.clean),
        "category_affinity": reports.category_affinity(ws.clean, ws.segments, 3),
        "at_risk_outreach": reports.outreach_list(ws.segments),
    }


def kpi_tables(ws: Workspace) -> dict[str, DataFrame]:
    """The dashboard measures in the filter contexts a dashboard asks for."""
    return {
        "kpi_overall": kpis.kpi_overall(ws.segments, ws.clean),
        "kpi_core": kpis.kpi_core(ws.clean),
        "kpi_monthly": kpis.kpi_monthly(ws.clean),
        "kpi_mom_growth": kpis.kpi_mom_growth(ws.clean),
        "kpi_mom_growth_by_category": kpis.kpi_mom_growth(ws.clean, by="category"),
        "kpi_customer_averages": kpis.kpi_customer_averages(ws.segments),
        "kpi_shares": kpis.kpi_shares(ws.segments),
        "kpi_by_country": kpis.kpi_by_country(ws.segments, ws.clean),
        "kpi_filtered": kpis.kpi_filtered(ws.segments, ws.clean, "Champions", "Electronics"),
        "kpi_by_segment": kpis.kpis(ws.segments, ws.clean, kpis.ALL_MEASURES, by=["customer_segment"]),
    }


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    entries = []
    for name, df in tables.items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        entries.append((name, path))
    return _written(spark, entries)


def _over_activity(spark: SparkSession, folder: str) -> Workspace:
    """The tables of a folder, with the orders reduced once for all reports and measures."""
    raw = Workspace(spark, folder)
    return Workspace(spark, folder, clean=customer_activity(raw.clean, raw.hot_customers), current=raw.current)


def refresh_reports(spark: SparkSession, folder: str, target: str, ws: Workspace | None = None) -> DataFrame:
    """Recompute the five reports and write each as a table below ``target``."""
    return _write_all(spark, report_tables(ws or _over_activity(spark, folder)), target)


def refresh_kpis(spark: SparkSession, folder: str, target: str, ws: Workspace | None = None) -> DataFrame:
    """Recompute the dashboard measures and write each context as a table below ``target``."""
    return _write_all(spark, kpi_tables(ws or _over_activity(spark, folder)), target)


def daily_refresh(spark: SparkSession, folder: str, target: str, method: str = "fixed") -> DataFrame:
    """The daily run: ingest landed files, upsert them, re-segment, rewrite reports and KPIs.

    Landed files of both kinds are ingested (whole files accepted or
    rejected), applied once to the versioned order and customer tables below
    ``target``, and every customer is segmented again from the merged tables.
    Rerunning the same day applies no file twice and gives the same tables.
    """
    base = target.rstrip("/")
    lines_path = table_path(folder, "landing_lines")
    tx = landing.ingest_landed_files(spark, lines_path, landing.TRANSACTION_FILES,
                                     f"{base}/staging/transactions", f"{base}/quarantine/transactions")
    cu = landing.ingest_landed_files(spark, lines_path, landing.CUSTOMER_FILES,
                                     f"{base}/staging/customers", f"{base}/quarantine/customers")
    orders = upsert.upsert_orders(spark, f"{base}/tables/orders", read_table(spark, folder, "purchases"), tx)
    customers = upsert.upsert_customers(spark, f"{base}/tables/customers", read_table(spark, folder, "shoppers"), cu)
    activity = customer_activity(orders, hot_keys(orders))
    ws = Workspace(spark, folder, clean=activity, current=customers, kmeans_method=method)
    segments_path = f"{base}/tables/customer_segments"
    ws.segmented.write.mode("overwrite").parquet(segments_path)
    ws.segments = spark.read.parquet(segments_path)
    summary = [_written(spark, [("customer_segments", segments_path)])]
    summary.append(_write_all(spark, report_tables(ws), f"{base}/reports"))
    summary.append(_write_all(spark, kpi_tables(ws), f"{base}/kpis"))
    activity.unpersist()
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out.orderBy(F.col("table_name"))

"""Shared, materialised intermediate tables of one data folder.

Most reports read the same few tables: clean orders, current customers, the
per-customer metrics and the segmented customer dimension.  A ``Workspace``
builds each of them once per session and data folder and keeps it:

- the clean orders and the tables with a row for every customer are written once as Parquet below the shared checkpoint folder and read
  back.  Later reads get column pruning and filter pushdown, the tables take no
  memory, and a lost executor loses nothing;
- small, cheap, deterministic tables and the K-Means features are persisted
  (memory, then disk); if an executor is lost they are recomputed from their
  lineage with the same result;
- scores and clusters follow from a customer's metrics and a few bounds or
  centres, so they are computed where they are read.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.time import ntz_literal
from shopscope.operators import cleaning, rfm, segmentation, skew
from shopscope.operators.segment_model import SegmentModel
from shopscope.session import checkpoint_root, work_dir
from shopscope.sources.tables import read_table


class Workspace:
    """Lazily built intermediate tables of the data folder ``folder``.

    ``clean`` and ``current`` may be given directly (for example the order and
    customer tables after an upsert) instead of being derived from the raw
    exports of the folder.  ``clean`` may also be the totals of
    ``customer_activity``: all but the tables of single orders follow from them.
    """

    def __init__(self, spark: SparkSession, folder: str, clean: DataFrame | None = None,
                 current: DataFrame | None = None, kmeans_method: str = "fixed",
                 ref: dt.datetime | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.kmeans_method = kmeans_method
        if clean is not None:
            self.__dict__["clean"] = clean
        if current is not None:
            self.__dict__["current"] = current
        if ref is not None:
            self.__dict__["ref"] = ref
        checkpoint_root(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once as Parquet below the shared checkpoint folder and read back."""
        path = f"{work_dir(self.spark, name)}/table"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def clean(self) -> DataFrame:
        return self.stored(cleaning.clean_purchases(self.purchases), "clean_purchases")

    @cached_property
    def current(self) -> DataFrame:
        return self.stored(cleaning.current_shoppers(self.shoppers), "current_shoppers")

    @cached_property
    def hot_customers(self) -> list:
        """Customer ids holding at least 1% of all orders (a bounded list)."""
        return skew.hot_keys(self.clean, "customer_id")

    @cached_property
    def ref(self) -> dt.datetime:
        return rfm.reference_time(self.clean)

    @cached_property
    def metrics(self) -> DataFrame:
        return rfm.rfm_metrics(self.clean, self.ref).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def metrics_all(self) -> DataFrame:
        return self.stored(rfm.rfm_metrics_all(self.current, self.clean, self.ref), "metrics_all")

    @cached_property
    def scores_quantile(self) -> DataFrame:
        return rfm.rfm_scores_quantile(self.metrics_all)

    @cached_property
    def scores_ntile(self) -> DataFrame:
        return rfm.rfm_scores_ntile(self.metrics)

    @cached_property
    def scaler(self) -> segmentation.Scaler:
        return segmentation.fit_scaler(self.metrics_all)

    @cached_property
    def features(self) -> DataFrame:
        # Held in memory, since every K-Means round reads it again.
        return segmentation.rfm_features(self.metrics_all, self.scaler).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def fixed_kmeans(self) -> segmentation.FixedKMeansResult:
        return segmentation.kmeans_fixed(self.features)

    @cached_property
    def learned_assignment(self) -> DataFrame:
        return segmentation.kmeans_best_of_starts(self.features)

    @cached_property
    def assignment(self) -> DataFrame:
        """Cluster of each customer: deterministic Lloyd ("fixed") or MLlib ("mllib")."""
        if self.kmeans_method == "mllib":
            return self.learned_assignment
        return self.fixed_kmeans.assignment

    @cached_property
    def profiles(self) -> DataFrame:
        return segmentation.cluster_profiles(self.assignment, self.metrics_all, self.scaler).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    @cached_property
    def labels(self) -> DataFrame:
        return segmentation.segment_labels(self.profiles)

    @cached_property
    def segmented(self) -> DataFrame:
        """The segmented customers, computed where they are read: a single reader moves only the columns it needs."""
        return segmentation.customer_segments(self.current, self.scores_quantile, self.assignment, self.labels)

    @cached_property
    def segments(self) -> DataFrame:
        return self.stored(self.segmented, "customer_segments")

    @cached_property
    def model(self) -> SegmentModel:
        """The deterministic segmentation as a model that can be saved and applied to other customers."""
        return SegmentModel.fitted(self.scaler, self.fixed_kmeans.centres, self.labels)

    @cached_property
    def quarter_ago(self) -> Workspace:
        """The same tables as of 90 days before the as-of time: earlier orders, customers signed up by then."""
        earlier = self.ref - dt.timedelta(days=90)
        cut = ntz_literal(earlier)
        return Workspace(
            self.spark, self.folder, ref=earlier,
            clean=self.clean.where(F.col("transaction_date") < cut),
            current=self.current.where(F.col("signup_date").isNull() | (F.col("signup_date") < cut)))


_LOCK = threading.Lock()
_WORKSPACES: dict = {}


def workspace(spark: SparkSession, folder: str, kmeans_method: str = "fixed") -> Workspace:
    """The workspace of ``folder`` for this session, built on first use."""
    key = (id(spark), spark.sparkContext.applicationId, folder.rstrip("/"), kmeans_method)
    with _LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = Workspace(spark, folder, kmeans_method=kmeans_method)
            _WORKSPACES[key] = ws
        return ws

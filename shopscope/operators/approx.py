"""Approximate summaries that avoid global sorts and exact distinct counts.

- Distinct buyers per month use HyperLogLog++ (``approx_count_distinct``).
- Quantile edges use the Greenwald-Khanna sketch behind
  ``percentile_approx``, merged across tasks, with a rank error of 1/accuracy.
- Approximate RFM scores compare each customer with four sketch edges per
  metric instead of numbering all customers in order.
- Heavy hitters come from a frequent-items sketch of fixed size, so a task
  sends one row however many customers exist.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.scoring import rfm_cell
from shopscope.functions.time import month_start
from shopscope.operators.ranking import with_positions

QUINTILE_PROBABILITIES = [0.2, 0.4, 0.6, 0.8]
SKETCH_ACCURACY = 10_000
METRIC_COLUMNS = {"recency": "recency_days", "frequency": "frequency_orders", "monetary": "monetary_spend"}


def approx_active_customers(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month (HyperLogLog++), exact order counts."""
    return (
        clean.groupBy(month_start(F.col("transaction_date")).alias("month_start"))
        .agg(
            F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("active_customers_estimate"),
            F.count(F.lit(1)).cast("long").alias("total_orders"),
        )
    )


def approx_quantile_edges(metrics: DataFrame, probabilities=QUINTILE_PROBABILITIES,
                          accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate quintile edges (metric, p, edge) of recency, frequency and spend."""
    probs = F.array(*[F.lit(p) for p in probabilities])
    edges = metrics.agg(
        *[F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias(name)
          for name, col in METRIC_COLUMNS.items()]
    )
    rows = []
    for name in METRIC_COLUMNS:
        for i, p in enumerate(probabilities):
            rows.append(F.struct(F.lit(name).alias("metric"), F.lit(p).alias("p"), F.col(name)[i].alias("edge")))
    return edges.select(F.explode(F.array(*rows)).alias("e")).select("e.metric", "e.p", "e.edge")


def _splitting_ids(metrics: DataFrame, splits: list[tuple[str, object, int, int]]) -> dict[tuple[str, object, int], str]:
    """The customer_id at which each group of tied customers is split.

    Each split names a metric, the tied value, the number of tied customers and how
    many of them belong to the lower side.  Only tied customers are put in order,
    those of all groups at once, whatever their number.
    """
    tied = sorted({(name, value, n) for name, value, n, _ in splits})
    if not tied:
        return {}
    before, starts = 0, {}
    for name, value, n in tied:
        starts[name, value] = before
        before += n
    wanted = {starts[name, value] + lower: (name, value, lower) for name, value, _, lower in splits}
    groups = [F.when(F.col(METRIC_COLUMNS[name]) == F.lit(value), F.lit(i)) for i, (name, value, _) in enumerate(tied)]
    members = metrics.select("customer_id", F.explode(F.array_compact(F.array(*groups))).alias("tie"))
    held: list = []
    placed, _ = with_positions(members, ["tie", "customer_id"], "place", held=held)
    found = {wanted[r.place]: r.customer_id for r in placed.where(F.col("place").isin(list(wanted))).collect()}
    for df in held:
        df.unpersist()
    return found


def approx_rfm_scores(metrics: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Quintile scores from sketch edges instead of a global ordering.

    For the quintile scores, a customer's bin rises past k exactly when it
    comes after the row at position j_k = floor(k (n - 1) / 5) + 1.  The value
    at j_k is estimated with a quantile sketch.  Recency ties share a score,
    so its edges are values.  Frequency and spend order ties by customer_id,
    so for them the share of a tied group that falls below an edge is counted
    and the group is split at exactly that place.  Scores keep the order of their metric.
    """
    n = metrics.count()
    if n < 2:
        raise ValueError(f"quintile scoring needs at least 2 customers, got {n}")
    positions = [(k * (n - 1)) // 5 + 1 for k in range(1, 5)]
    probs = F.array(*[F.lit(j / n) for j in positions])
    edge_row = metrics.agg(
        *[F.percentile_approx(F.col(c), probs, accuracy).alias(name) for name, c in METRIC_COLUMNS.items()]
    ).collect()[0]
    edges = {name: list(edge_row[name]) for name in METRIC_COLUMNS}

    # Exact counts below and at each frequency and spend edge, in one pass.
    counts = []
    for name in ("frequency", "monetary"):
        col = METRIC_COLUMNS[name]
        for k, e in enumerate(edges[name]):
            counts.append(F.sum(F.when(F.col(col) < F.lit(e), 1).otherwise(0)).alias(f"{name}_below_{k}"))
            counts.append(F.sum(F.when(F.col(col) == F.lit(e), 1).otherwise(0)).alias(f"{name}_at_{k}"))
    count_row = metrics.agg(*counts).collect()[0]

    # How many of the customers tied at each edge stay below it; a group is split only if some do and some do not.
    lower = {(name, k): positions[k] - int(count_row[f"{name}_below_{k}"] or 0)
             for name in ("frequency", "monetary") for k in range(len(positions))}
    tied = {key: int(count_row[f"{key[0]}_at_{key[1]}"] or 0) for key in lower}
    ids = _splitting_ids(metrics, [(name, edges[name][k], tied[name, k], n_lower) for (name, k), n_lower in lower.items()
                                   if 0 < n_lower < tied[name, k]])

    def split_bin(name: str) -> Column:
        col = F.col(METRIC_COLUMNS[name])
        above = []
        for k, e in enumerate(edges[name]):
            past = col > F.lit(e)
            if lower[name, k] <= 0:
                past = col >= F.lit(e)
            elif lower[name, k] < tied[name, k]:
                past = past | ((col == F.lit(e)) & (F.col("customer_id") > F.lit(ids[name, e, lower[name, k]])))
            above.append(F.when(past, 1).otherwise(0))
        return (F.lit(1) + sum(above[1:], above[0])).cast("int")

    r_above = [F.when(F.col("recency_days") > F.lit(e), 1).otherwise(0) for e in edges["recency"]]
    r_score = (F.lit(5) - sum(r_above[1:], r_above[0])).cast("int")
    scored = metrics.select("customer_id", r_score.alias("r_score"), split_bin("frequency").alias("f_score"),
                            split_bin("monetary").alias("m_score"))
    return scored.select(
        "customer_id", "r_score", "f_score", "m_score",
        rfm_cell(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_cell"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
    )


def heavy_hitter_customers(clean: DataFrame, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all orders, found in one pass.

    Every id at ``min_share`` or above is returned and none below ``min_share -
    slack``.  The sketch tracks as many ids as ``slack`` asks for: with room for m
    ids its counts are off by at most 3.5 / m of all orders, which is kept below half
    the slack.
    """
    tracked = math.ceil(7 / slack)
    if not 0 < slack < min_share or tracked > 1_000_000:
        raise ValueError("slack must be below min_share and at least 0.000007")
    reported = math.ceil(1 / (min_share - slack)) + 1
    # A missing customer can be frequent too, so there is room for one more.
    found = clean.agg(F.expr(f"approx_top_k(customer_id, {reported}, {max(tracked, reported)})").alias("top"), F.count("*").alias("total"))
    return found.select("total", F.inline("top").alias("customer_id", "n")).where(
        F.col("customer_id").isNotNull() & (F.col("n") >= F.col("total") * (min_share - slack / 2))).select(
        "customer_id", F.col("n").alias("orders_estimate"), (F.col("n") / F.col("total")).cast("double").alias("share_estimate"))


def approx_order_value_quantiles(clean: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile order value per category, exact counts."""
    q = F.percentile_approx(F.col("order_value").cast("double"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return clean.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("order_count"), q.alias("_q")).select(
        "category", "order_count", F.col("_q")[0].alias("median_value"), F.col("_q")[1].alias("p90_value")
    )

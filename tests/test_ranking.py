"""The distributed rank helper and the score maps against plain definitions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopscope.functions.scoring import ntile_of, quantile_bin
from shopscope.operators.ranking import with_min_rank, with_positions


def _table(spark, n, distinct, seed):
    rng = random.Random(seed)
    rows = [(f"C{i:05d}", rng.randrange(distinct)) for i in range(n)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "customer_id string, v int")


@pytest.mark.parametrize("n,distinct", [(1, 1), (7, 2), (200, 3), (1000, 1000)])
def test_positions_equal_row_number(spark, n, distinct):
    df = _table(spark, n, distinct, n)
    got, count = with_positions(df, [F.col("v").asc(), F.col("customer_id").asc()], "pos", partitions=5)
    w = Window.orderBy("v", "customer_id")
    expected = {r.customer_id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert count == n
    assert {r.customer_id: r.pos for r in got.collect()} == expected


def test_min_rank_equals_sql_rank(spark):
    df = _table(spark, 300, 7, 3)
    got, _ = with_min_rank(df, "v", "customer_id", "rk", partitions=4)
    expected = {r.customer_id: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy("v"))).collect()}
    assert {r.customer_id: r.rk for r in got.collect()} == expected


def test_positions_do_not_depend_on_partition_count(spark):
    df = _table(spark, 500, 4, 9)
    a, _ = with_positions(df, ["v", "customer_id"], "pos", partitions=2)
    b, _ = with_positions(df, ["v", "customer_id"], "pos", partitions=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.mark.parametrize("n", list(range(1, 24)) + [101])
def test_ntile_matches_sql(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "p")
    got = df.select("p", ntile_of(F.col("p"), n).alias("t"), F.ntile(5).over(Window.orderBy("p")).alias("sql"))
    for r in got.collect():
        assert r.t == r.sql, (n, r.p)


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 7, 11, 50, 1001])
def test_quantile_bin_is_ceiling_formula(spark, n):
    rows = spark.range(1, n + 1).select(F.col("id").alias("p"), quantile_bin(F.col("id"), n).alias("b")).collect()
    for r in rows:
        assert r.b == max(1, math.ceil(5 * (r.p - 1) / (n - 1)))

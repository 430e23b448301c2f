"""The distributed global rank equals Spark's single-task rank window, ties and NULLs included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketvault.operators.ranking import global_rank
from basketvault.session import RECOMMENDED, apply_recommended


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_matches_rank_window(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (i, rng.choice([None, 0.0, 0.25, 0.5, 1.0]), rng.choice([None, 1, 2, 3]), rng.choice([None, 10, 20]))
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "row_id int, rate double, orders int, pid int")
    order = [F.col("rate").desc(), F.col("orders").desc(), F.col("pid").asc()]
    want = df.withColumn("r", F.rank().over(Window.orderBy(*order)))
    got = global_rank(df, order, ["rate", "orders", "pid"], "r", partitions)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_recommended_settings_fill_only_unset(spark):
    applied = apply_recommended(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
    assert set(applied) <= set(RECOMMENDED)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

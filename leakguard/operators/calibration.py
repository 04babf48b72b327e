"""Sigmoid (Platt) calibration of frozen model scores, fitted per key on validation rows.

For every key (for example run and model) the two parameters ``A, B`` of
``q = 1 / (1 + exp(A * s + B))`` minimise the cross-entropy against the
smoothed targets ``(P + 1) / (P + 2)`` for positives and ``1 / (N + 2)`` for
negatives. The fit is Newton's method in which each step is one grouped
aggregation of gradients and Hessians over the rows of all keys at once, so a
key with many rows is summed in parallel rather than held by one task. Only
the parameters (two numbers per key) travel to the driver between steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 50
TOLERANCE = 1e-10


def platt_fit(rows: DataFrame, keys: Sequence[str], score: str = "s") -> DataFrame:
    """Fit ``A, B`` per key on ``rows`` (keys, score, label); keys lacking a class are absent."""
    keys = list(keys)
    spark = rows.sparkSession
    data = rows.select(*keys, F.col(score).cast("double").alias("s"), F.col("label").cast("int").alias("label")).where(
        F.col("s").isNotNull()
    )
    counts = data.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N")
    ).where((F.col("P") > 0) & (F.col("N") > 0))
    data = data.join(counts, keys).withColumn(
        "t",
        F.when(F.col("label") == 1, (F.col("P") + 1.0) / (F.col("P") + 2.0)).otherwise(1.0 / (F.col("N") + 2.0)),
    ).select(*keys, "s", "t").cache()
    state = [
        (*[r[k] for k in keys], 0.0, math.log((r["N"] + 1.0) / (r["P"] + 1.0))) for r in counts.collect()
    ]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in data.schema.fields if f.name in keys])
    schema += ", a double, b double"
    for _ in range(MAX_STEPS):
        params = spark.createDataFrame(state, schema)
        f = F.col("a") * F.col("s") + F.col("b")
        q = 1 / (1 + F.exp(f))
        g = F.col("t") - q
        h = q * (1 - q)
        sums = data.join(F.broadcast(params), keys).groupBy(*keys, "a", "b").agg(
            F.sum(g * F.col("s")).alias("ga"),
            F.sum(g).alias("gb"),
            F.sum(h * F.col("s") * F.col("s")).alias("haa"),
            F.sum(h * F.col("s")).alias("hab"),
            F.sum(h).alias("hbb"),
        ).collect()
        new_state, worst = [], 0.0
        for r in sums:
            haa, hab, hbb = r["haa"] + 1e-12, r["hab"], r["hbb"] + 1e-12
            det = haa * hbb - hab * hab
            da = (hbb * r["ga"] - hab * r["gb"]) / det
            db = (haa * r["gb"] - hab * r["ga"]) / det
            step = max(abs(da), abs(db))
            if step > 10:
                da, db = da * 10 / step, db * 10 / step
            worst = max(worst, abs(da), abs(db))
            new_state.append((*[r[k] for k in keys], r["a"] - da, r["b"] - db))
        state = new_state
        if worst < TOLERANCE:
            break
    data.unpersist()
    return spark.createDataFrame(state, schema)


def apply_platt(rows: DataFrame, params: DataFrame, keys: Sequence[str], score: str = "s") -> DataFrame:
    """Calibrated probability ``p_calibrated`` for rows of keys that have fitted parameters."""
    keys = list(keys)
    return rows.join(F.broadcast(params), keys).withColumn(
        "p_calibrated", 1 / (1 + F.exp(F.col("a") * F.col(score) + F.col("b")))
    )

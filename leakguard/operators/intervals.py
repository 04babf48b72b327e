"""Intervals of classification metrics by resampling whole groups.

Rows of one group (scans of a patient) resemble each other, so resampling single
rows would make intervals too narrow. Here, a replicate draws as many groups as
there are, with replacement, and takes all rows of a group as often as it is drawn.

Replicates never copy rows. Every group is first reduced to counts by range of
score; blocks of groups then draw their own share of every replicate and return
summed counts, which are added up over the blocks. A group of any size and any
number of groups therefore fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.functions.metrics import threshold_metric_columns
from leakguard.operators import evaluation as ev
from leakguard.sources.tables import materialize

METRICS = ("macro_f1", "roc_auc", "pr_auc", "balanced_accuracy")
#: Ranges of score, each with about as many rows; scores of one range count as ties in replicates.
BINS = 500
#: Groups that one task resamples.
BLOCK_GROUPS = 20_000


def group_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per group and range of score: positives, negatives, and those of them predicted as 1 at 0.5."""
    place = F.expr(f"(tp + fp - pos - neg) * {BINS} div (n_pos + n_neg)")
    bins = ev.ranked_counts(rows, keys).select(*keys, "p", place.cast("int").alias("bin"))
    label, hit = F.col("label"), F.col("p") >= 0.5
    return rows.join(bins, [*keys, "p"]).groupBy(*keys, "group_id", "bin").agg(
        F.count_if(label == 1).alias("pos"),
        F.count_if(label == 0).alias("neg"),
        F.count_if((label == 1) & hit).alias("tp"),
        F.count_if((label == 0) & hit).alias("fp"),
    )


def _resampler(replicates: int, seed: int):
    """Summed counts of a block's groups in every replicate; replicate 0 has each group once."""

    def resample(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        block, sizes = key[-1], np.asarray(part["sizes"].iloc[0])
        # Every block draws the same division of each replicate's groups among the blocks.
        shares = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), replicates)[:, block]
        own = np.random.default_rng([seed, block])
        names, group = np.unique(part["group_id"].to_numpy(str), return_inverse=True)
        bins, last = part["bin"].to_numpy(), np.zeros(len(part), int)
        column = np.concatenate([bins, BINS + bins, 2 * BINS + last, 2 * BINS + 1 + last])
        count = np.concatenate([part[c].to_numpy(float) for c in ("pos", "neg", "tp", "fp")])
        cell = np.tile(group, 4)[count > 0]
        column, count = column[count > 0], count[count > 0]
        sums = []
        for share in [None, *shares]:
            times = np.ones(len(names)) if share is None else np.bincount(own.integers(0, len(names), share), minlength=len(names))
            sums.append(np.bincount(column, times[cell] * count, 2 * BINS + 2))
        return pd.DataFrame({**dict(zip(part.columns, key[:-1])), "replicate": range(replicates + 1), "sums": sums})

    return resample


def _areas(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Confusion counts and the areas under both curves from summed counts."""
    for part in parts:
        if part.empty:
            continue
        sums = np.stack(part.pop("sums").to_numpy())
        pos, neg = sums[:, :BINS], sums[:, BINS : 2 * BINS]
        tp, fp = pos.cumsum(1), neg.cumsum(1)
        positives, negatives = tp[:, -1], fp[:, -1]
        with np.errstate(invalid="ignore", divide="ignore"):
            roc = (neg * (tp - pos / 2)).sum(1) / (positives * negatives)
            steps = np.where(pos > 0, pos * tp / (tp + fp), 0).sum(1) / positives
        both = (positives > 0) & (negatives > 0)
        hits, alarms = sums[:, -2], sums[:, -1]
        found = {"tp": hits, "fp": alarms, "tn": negatives - alarms, "fn": positives - hits}
        yield part.assign(**found, roc_auc=np.where(both, roc, np.nan), pr_auc=np.where(both, steps, np.nan))


def metric_intervals(rows: DataFrame, keys: Sequence[str], replicates: int = 1000, seed: int = 42, level: float = 0.95) -> DataFrame:
    """Value and interval of four metrics per key, from rows ``keys, group_id, label, p``.

    ``value`` is exact. The ends are quantiles of the replicates, moved by what
    the ranges of score change in the value itself (nothing, up to ``BINS``
    rows). Replicates without a class have no areas and are skipped there. The
    order of rows doesn't matter, and all keys share their draws.
    """
    keys, spark = list(keys), rows.sparkSession
    cells = materialize(spark, group_cells(rows, keys), "group_cells")
    n_groups = cells.groupBy(*keys).agg(F.count_distinct("group_id").alias("n_groups"))
    block = F.pmod(F.xxhash64("group_id"), F.ceil(F.col("n_groups") / BLOCK_GROUPS)).cast("int")
    cells = cells.join(n_groups, keys).withColumn("block", block)
    sizes = cells.groupBy(*keys, "block").agg(F.count_distinct("group_id").alias("size"))
    by_block = F.map_from_entries(F.collect_list(F.struct("block", "size")))
    numbers = F.sequence(F.lit(0), F.ceil(F.col("n_groups") / BLOCK_GROUPS).cast("int") - 1)
    sizes = sizes.groupBy(*keys).agg(by_block.alias("known")).join(n_groups, keys)
    sizes = sizes.select(*keys, F.transform(numbers, lambda b: F.coalesce(F.col("known")[b], F.lit(0))).alias("sizes"))
    blocks = cells.drop("n_groups").join(sizes, keys)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)
    drawn = blocks.groupBy(*keys, "block").applyInPandas(_resampler(replicates, seed), f"{kinds}, replicate int, sums array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    counts = "tp double, fp double, tn double, fn double, roc_auc double, pr_auc double"
    judged = drawn.groupBy(*keys, "replicate").agg(total).mapInPandas(_areas, f"{kinds}, replicate int, {counts}")
    at_half = threshold_metric_columns(*[F.col(c) for c in ("tp", "fp", "tn", "fn")])
    judged = judged.withColumns({m: at_half[m] for m in METRICS if m in at_half})
    long = judged.unpivot([*keys, "replicate"], list(METRICS), "metric", "found")
    again = F.when(F.col("replicate") > 0, F.col("found"))
    tail = (1 - level) / 2
    ends = long.groupBy(*keys, "metric").agg(
        F.max(F.when(F.col("replicate") == 0, F.col("found"))).alias("whole"),
        F.percentile(again, F.lit(tail)).alias("low"),
        F.percentile(again, F.lit(1 - tail)).alias("high"),
    )
    values = ev.model_performance(rows, keys).unpivot(keys, list(METRICS), "metric", "value")

    def end(name: str) -> F.Column:
        moved = F.col("value") + (F.col(name) - F.col("whole"))
        return F.when(moved.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), moved)))

    return values.join(ends, [*keys, "metric"]).join(n_groups, keys).select(
        *keys, "metric", "value", "n_groups", end("low").alias("ci_low"), end("high").alias("ci_high")
    )

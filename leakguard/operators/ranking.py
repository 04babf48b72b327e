"""Ordered running totals and exact quantiles without putting a key in one task.

A window ``partitionBy(key).orderBy(x)`` sorts every row of a key inside one
task, which fails when one key holds a large share of the data. The helpers
here use two levels instead: rows are cut into value ranges from a mergeable
approximate quantile sketch, totals per range are added up over the small
(key, range) table, and only one range of one key is ever sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_KEY = 64
DIRECT_WINDOW_ROWS = 2_000_000
SKETCH_ACCURACY = 10_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str],
    index: str | None = None,
    totals: bool = False,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same key with ``order`` <= this row's.

    Ties in ``order`` share one total. With ``index`` set, also add a 1-based
    position in ascending ``order`` (ties broken arbitrarily, so pass distinct
    values when the position matters). With ``totals``, add ``total_<c>`` per key.

    Keys with at most ``DIRECT_WINDOW_ROWS`` rows are summed by one window per
    key; larger keys (found by a size check) take the two-level range path.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_key_rows"))
    large = sizes.where(F.col("_key_rows") > DIRECT_WINDOW_ROWS).select(*keys)
    if large.isEmpty():
        return _direct_totals(df, keys, order, sums, index, totals)
    # At most (all rows / DIRECT_WINDOW_ROWS) keys are large, so this list is small.
    large = F.broadcast(large)
    small_rows = df.join(large, keys, "left_anti")
    large_rows = df.join(large, keys, "left_semi")
    return _direct_totals(small_rows, keys, order, sums, index, totals).unionByName(
        _ranged_totals(large_rows, keys, order, sums, index, totals)
    )


def _direct_totals(df, keys, order, sums, index, totals):
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    upto = spec.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(upto))
    if index:
        out = out.withColumn(index, F.row_number().over(spec.orderBy(order)).cast("long"))
    if totals:
        for c in sums:
            out = out.withColumn(f"total_{c}", F.sum(c).over(spec))
    return out


def _ranged_totals(df, keys, order, sums, index, totals):
    keys = list(keys)
    fractions = [i / RANGES_PER_KEY for i in range(1, RANGES_PER_KEY)]
    edges = df.groupBy(*keys).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(order, fractions, SKETCH_ACCURACY))).alias("_edges")
    )
    x = F.col(order)
    ranged = df.join(edges, keys).withColumn(
        "_range", F.size(F.filter("_edges", lambda e: e < x))
    ).drop("_edges")

    per_range = ranged.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), *[F.sum(c).alias(f"_rsum_{c}") for c in sums]
    )
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off_rows")] + [
        F.coalesce(F.sum(f"_rsum_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums
    ]
    whole = Window.partitionBy(*keys)
    total_cols = [F.sum(f"_rsum_{c}").over(whole).alias(f"total_{c}") for c in sums] if totals else []
    offsets = per_range.select(*keys, "_range", *offset_cols, *total_cols)

    out = ranged.join(offsets, keys + ["_range"])
    within = Window.partitionBy(*keys, "_range").orderBy(order)
    upto = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(upto))
    if index:
        out = out.withColumn(index, (F.col("_off_rows") + F.row_number().over(within)).cast("long"))
    return out.drop("_range", "_off_rows", *[f"_off_{c}" for c in sums])


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """Exact quantiles of ``value`` per key with linear interpolation.

    The quantile at ``q`` sits at position ``q * (n - 1)`` (from 0) of the
    sorted non-null values, interpolating between its neighbours. Returns
    ``keys, q, n, quantile``; a key with no value is absent. Duplicated values
    are first counted, so repeats cost nothing.
    """
    keys = list(keys)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_c"))
    )
    cum = running_totals(counted, keys, value, ["_c"], totals=True)
    cum = cum.select(
        *keys,
        F.col(value).alias("_v"),
        (F.col("cum__c") - F.col("_c")).alias("_first"),
        (F.col("cum__c") - 1).alias("_last"),
        F.col("total__c").alias("n"),
    )
    sizes = cum.select(*keys, "n").distinct()
    prob_arr = F.array(*[F.lit(float(q)) for q in probs])
    targets = sizes.select(*keys, "n", F.explode(prob_arr).alias("q")).select(
        *keys,
        "n",
        "q",
        F.floor(F.col("q") * (F.col("n") - 1)).cast("long").alias("_lo"),
        (F.col("q") * (F.col("n") - 1) - F.floor(F.col("q") * (F.col("n") - 1))).alias("_frac"),
    ).withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))

    def value_at(rank_col: str, name: str) -> DataFrame:
        t = targets.select(*keys, "q", F.col(rank_col).alias("_rank")).alias("t")
        c = cum.drop("n").alias("c")
        cond = [F.col(f"t.{k}") == F.col(f"c.{k}") for k in keys] + [
            F.col("c._first") <= F.col("t._rank"),
            F.col("t._rank") <= F.col("c._last"),
        ]
        return t.join(c, cond).select(*[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.q").alias("q"), F.col("c._v").alias(name))

    lo = value_at("_lo", "_vlo")
    hi = value_at("_hi", "_vhi")
    return (
        targets.join(lo, keys + ["q"])
        .join(hi, keys + ["q"])
        .select(
            *keys,
            "q",
            "n",
            F.when(F.col("_frac") == 0, F.col("_vlo"))
            .otherwise(F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
            .alias("quantile"),
        )
    )


def quantile_columns(quantiles: DataFrame, keys: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot the long output of :func:`exact_quantiles` into one column per probability."""
    keys = list(keys)
    aggs: list[Column] = [F.first("n").alias("n")]
    for q, name in names.items():
        aggs.append(F.max(F.when(F.col("q") == F.lit(float(q)), F.col("quantile"))).alias(name))
    return quantiles.groupBy(*keys).agg(*aggs)


def ordered_positions(
    df: DataFrame,
    keys: Sequence[str],
    ranges: Sequence[Column],
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based position in ``(ranges..., order...)`` order within each key.

    ``ranges`` must be a coarse, order-preserving prefix of the full order (for
    example a label, a size and the first hex digits of a hash). Rows are
    numbered inside each range, and ranges are offset by the row counts of the
    ranges before them, so no task ever holds more than one range of one key.
    """
    keys = list(keys)
    range_names = [f"_r{i}" for i in range(len(ranges))]
    tagged = df.select("*", *[c.alias(n) for c, n in zip(ranges, range_names)])
    per_range = tagged.groupBy(*keys, *range_names).agg(F.count("*").alias("_rows"))
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = spec.orderBy(*range_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *keys, *range_names, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy(*keys, *range_names).orderBy(*order)
    return (
        tagged.join(offsets, keys + range_names)
        .withColumn(name, F.col("_off") + F.row_number().over(within))
        .drop("_off", *range_names)
    )

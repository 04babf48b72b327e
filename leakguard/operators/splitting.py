"""Group-aware splitting: fold counts, stratified group folds, holdout splits and leak checks.

A group (patient, customer, device) is never divided: folds and splits are
assigned to one row per group and joined back to the samples. Fold assignment
is a deterministic rule instead of a sequential assigner, so it runs as one
distributed ordering: groups are ordered by label, size (descending) and a
seeded MD5 hash of the group id, and the i-th group goes to fold
``(i - 1) mod k + 1``. Both classes therefore spread evenly over the folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.operators.ranking import ordered_positions

SPLITS = ("train", "val", "test")
SPLIT_PAIRS = (("train", "val"), ("train", "test"), ("val", "test"))
HASH_RANGE_DIGITS = 3


def group_table(samples: DataFrame, group: str = "group_id") -> DataFrame:
    """One row per group: ``group_id``, ``label`` (that of its lowest row_id), ``n_rows``."""
    return samples.groupBy(group).agg(
        F.min_by("label", "row_id").cast("int").alias("label"), F.count("*").alias("n_rows")
    )


def fold_count_table(groups: DataFrame, requested: int = 5) -> DataFrame:
    """One row: requested, groups per class, and ``n_folds = max(2, min(requested, rarer class groups))``."""
    counts = groups.agg(
        F.count_if(F.col("label") == 0).alias("negative_groups"),
        F.count_if(F.col("label") == 1).alias("positive_groups"),
    )
    return counts.select(
        F.lit(int(requested)).alias("requested"),
        "negative_groups",
        "positive_groups",
        F.greatest(
            F.lit(2), F.least(F.lit(int(requested)), F.least("negative_groups", "positive_groups"))
        ).cast("int").alias("n_folds"),
    )


def fold_count(groups: DataFrame, requested: int = 5) -> int:
    """The number of grouped folds possible (a single scalar for the driver)."""
    return int(fold_count_table(groups, requested).first()["n_folds"])


def stratified_group_folds(
    groups: DataFrame, k, seed: int, group: str = "group_id", keys: Sequence[str] = ()
) -> DataFrame:
    """Assign each group of a group table to a fold 1..k, balancing classes.

    Ordering: label ascending, ``n_rows`` descending, then the lower-case hex
    MD5 of ``seed:group_id`` ascending. The seed only reorders groups of equal
    label and size. With ``keys``, each key (such as a run) is numbered
    separately, and ``k`` may be a column holding each key's fold count.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(group)))
    k = k if isinstance(k, F.Column) else F.lit(int(k))
    numbered = ordered_positions(
        groups,
        list(keys),
        [F.col("label"), -F.col("n_rows"), F.substring(h, 1, HASH_RANGE_DIGITS)],
        [h],
        name="_i",
    )
    return numbered.withColumn("fold", (((F.col("_i") - 1) % k) + 1).cast("int")).drop("_i")


def group_holdout(groups: DataFrame, seed: int = 42, test_folds: int = 5, val_folds: int = 4) -> DataFrame:
    """Split groups into train / val / test (about 60/20/20).

    Test is fold 1 of ``test_folds`` stratified group folds (seed); validation
    is fold 1 of ``val_folds`` folds over the remaining groups (seed + 1).
    """
    groups = groups.select("group_id", "label", "n_rows")
    k_test = fold_count(groups, test_folds)
    first = stratified_group_folds(groups, k_test, seed)
    rest = first.where(F.col("fold") != 1).drop("fold")
    k_val = fold_count(rest, val_folds)
    second = stratified_group_folds(rest, k_val, seed + 1)
    test = first.where(F.col("fold") == 1).select("group_id", "label", "n_rows", F.lit("test").alias("split"))
    other = second.select(
        "group_id",
        "label",
        "n_rows",
        F.when(F.col("fold") == 1, F.lit("val")).otherwise(F.lit("train")).alias("split"),
    )
    return test.unionByName(other)


def check_one_split_per_group(assignment: DataFrame) -> None:
    """Raise when any group is assigned to more than one split."""
    dup = assignment.groupBy("group_id").agg(F.count_distinct("split").alias("k")).where(F.col("k") > 1)
    bad = dup.limit(5).collect()
    if bad:
        raise ValueError(f"groups in more than one split: {[r['group_id'] for r in bad]}")


def split_summary(samples: DataFrame, assignment: DataFrame) -> DataFrame:
    """Rows and groups per split and class; all three splits appear."""
    rows = samples.select("group_id", "label").join(assignment.select("group_id", "split"), "group_id")
    agg = rows.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.count_distinct("group_id").alias("groups"),
        F.count_if(F.col("label") == 0).alias("negative_rows"),
        F.count_if(F.col("label") == 1).alias("positive_rows"),
        F.count_distinct(F.when(F.col("label") == 0, F.col("group_id"))).alias("negative_groups"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("group_id"))).alias("positive_groups"),
    )
    names = samples.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = ["rows", "groups", "negative_rows", "positive_rows", "negative_groups", "positive_groups"]
    return names.join(agg, "split", "left").select(
        "split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def split_select(samples: DataFrame, assignment: DataFrame, splits: Sequence[str] = ("train", "val")) -> DataFrame:
    """Sample rows whose group is in one of ``splits``, with the split name; whole groups only."""
    chosen = assignment.where(F.col("split").isin(list(splits))).select("group_id", "split")
    return samples.join(chosen, "group_id")


def split_overlap(rows: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Groups shared by each split pair within each key; ``leaking`` when any is shared."""
    keys = list(keys)
    per_group = rows.select(*keys, "group_id", "split").distinct().groupBy(*keys, "group_id").agg(
        F.collect_set("split").alias("_s")
    )
    shared = per_group.groupBy(*keys).agg(
        *[
            F.count_if(F.array_contains("_s", a) & F.array_contains("_s", b)).alias(f"{a}__{b}")
            for a, b in SPLIT_PAIRS
        ]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b"), F.col(f"{a}__{b}").alias("shared_groups"))
            for a, b in SPLIT_PAIRS
        ]
    )
    return shared.select(*keys, F.inline(pairs)).withColumn("leaking", F.col("shared_groups") > 0)

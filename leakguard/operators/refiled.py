"""Scans filed under two patients, found by their features.

Two scans match when at least nine tenths of the positions where either has a
value hold the same value in both. Group ids can't reveal such a pair, yet it
puts the same scan on both sides of a split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions whose values are matched together.
WIDTH = 4


def refiled_scans(samples: DataFrame) -> DataFrame:
    """Matching pairs of different groups, from rows ``row_id, group_id, features`` with unique ids.

    Features are cut into parts of four positions. If a tenth of the positions
    differ at most, so do at most two fifths of the parts that hold a value, and
    matching scans share one of their rarest two fifths of parts plus one. Only
    scans that do are compared in full. Values that very many scans have in common are thus
    no meeting point, unless a scan has nothing rarer. Nulls equal nothing;
    scans without any value match nothing.
    """
    missing = F.lit(float("nan"))
    values = F.transform("features", lambda x: F.coalesce(x + 0.0, missing))
    starts = F.sequence(F.lit(0), F.size("features") - 1, F.lit(WIDTH))
    parts = F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice(values, at + 1, WIDTH).alias("values")))
    filled = F.filter(parts, lambda part: F.exists(part["values"], lambda x: ~F.isnan(x)))
    hashed = F.transform(filled, lambda part: F.xxhash64(part["at"], part["values"]))
    rows = samples.where(F.size("features") > 0).select("row_id", "group_id", F.explode(hashed).alias("part"))
    usage = rows.groupBy("part").agg(F.count("*").alias("n"), (F.min("group_id") < F.max("group_id")).alias("shared"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "part", "shared")))
    own = rows.join(usage, "part").groupBy("row_id", "group_id").agg(ordered.alias("parts"))
    rarest = F.slice("parts", 1, F.floor(F.size("parts") * 2 / 5).cast("int") + 1)
    keyed = own.select("row_id", "group_id", F.inline(rarest)).where("shared").select("row_id", "group_id", "part")
    a, b = keyed.alias("a"), keyed.alias("b")
    met = (F.col("a.part") == F.col("b.part")) & (F.col("a.row_id") < F.col("b.row_id")) & (F.col("a.group_id") != F.col("b.group_id"))
    pairs = a.join(b, met).select(F.col("a.row_id").alias("row_id_a"), F.col("b.row_id").alias("row_id_b")).distinct()
    for side in ("a", "b"):
        whole = samples.select(*[F.col(c).alias(f"{c}_{side}") for c in ("row_id", "group_id", "features")])
        pairs = pairs.join(whole, f"row_id_{side}")
    both = F.arrays_zip("features_a", "features_b")
    n = F.size(F.filter(both, lambda x: x["features_a"].isNotNull() | x["features_b"].isNotNull()))
    n_equal = F.size(F.filter(both, lambda x: x["features_a"] == x["features_b"]))
    counted = pairs.select("row_id_a", "row_id_b", "group_id_a", "group_id_b", n.alias("n"), n_equal.alias("n_equal"))
    return counted.where("n > 0 and 10 * n_equal >= 9 * n").select(
        "row_id_a", "row_id_b", "group_id_a", "group_id_b", (F.col("n_equal") / F.col("n")).alias("equal_share")
    )

"""Feature preparation fitted on training rows only, applied to any rows.

Stages, in this fixed order (later stages see the output of earlier ones):

1. non-finite values to null (done at ingestion),
2. median imputation (features with no training value are dropped),
3. variance filter (constant features dropped),
4. correlation filter (a feature is dropped when any earlier feature has
   absolute Pearson r above the threshold with it; not greedy),
5. robust scaling ``(x - median) / IQR`` (an IQR of 0 becomes 1),
6. mRMR selection of ``k`` features by nearest-neighbour mutual information
   minus mean absolute correlation with the already selected ones.

Statistics over rows are Spark jobs: exact quantiles, variances and mutual
information from one grouping by feature or, for large training sets, from
counts and ranges of values; the correlation matrix from products added up in
every task.
The fitted state is sized by the feature count, so it is collected once and
applied as a single array expression, keeping the transform inside
whole-stage code generation. Names travel with positions: the transformed
array's slot ``r`` holds the feature named at selection rank ``r``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators.feature_values import JITTER_STEPS, QUANT_BITS, correlations, neighbour_information, value_statistics
from leakguard.operators.ranking import running_totals

CORR_THRESHOLD = 0.95
MRMR_K = 30
MI_NEIGHBOURS = 3
EULER_GAMMA = 0.5772156649015329
STAGES = ("impute", "variance", "correlation", "scale", "selection")
#: Rows up to which one task handles all values of a feature; integers of 64 bits then hold them with their jitter.
GROUPED_ROWS = 150_000


def train_long(rows: DataFrame, features_col: str = "features") -> DataFrame:
    """Non-null cells of a packed feature array as ``row_id, pos, x``."""
    return rows.select("row_id", F.posexplode(features_col).alias("pos", "x")).where(F.col("x").isNotNull())


@dataclass
class PreparationFit:
    """Fitted state of one training set (``fit_id``), all of it sized by the feature count."""

    fit_id: str
    names: list[str]
    n_values: list[int]
    medians: list[float | None]
    variances: dict[int, float] = field(default_factory=dict)
    var_kept: list[int] = field(default_factory=list)
    abs_r: np.ndarray | None = None
    corr_kept: list[int] = field(default_factory=list)
    dropped_by: dict[int, int | None] = field(default_factory=dict)
    quartiles: dict[int, tuple[float, float, float]] = field(default_factory=dict)
    mi: dict[int, float] = field(default_factory=dict)
    ranking: list[tuple[int, float, float]] = field(default_factory=list)

    # ----- derived views -------------------------------------------------------------------
    @property
    def impute_kept(self) -> list[int]:
        return [p for p, n in enumerate(self.n_values) if n > 0]

    def center(self, p: int) -> float:
        return self.quartiles[p][1]

    def scale(self, p: int) -> float:
        q1, _, q3 = self.quartiles[p]
        return (q3 - q1) if q3 - q1 != 0 else 1.0

    def selected(self, k: int | None = None) -> list[int]:
        """Positions chosen by mRMR in selection order, clamped to ``[1, candidates]``."""
        k = MRMR_K if k is None else k
        k = max(1, min(k, len(self.ranking)))
        return [p for p, _, _ in self.ranking[:k]]

    # ----- transforms ----------------------------------------------------------------------
    def scaled_expr(self, positions: Sequence[int], features: Column) -> Column:
        """Imputed, robust-scaled values of ``positions`` as one array expression."""
        return F.array(
            *[
                (F.coalesce(features[p], F.lit(float(self.medians[p]))) - F.lit(self.center(p))) / F.lit(self.scale(p))
                for p in positions
            ]
        )

    def transform(self, rows: DataFrame, k: int | None = None, features_col: str = "features") -> DataFrame:
        """Replace the feature array by the ``k`` selected, scaled values in selection order."""
        return rows.withColumn(features_col, self.scaled_expr(self.selected(k), F.col(features_col)))

    def transform_all(self, rows: DataFrame, features_col: str = "features") -> DataFrame:
        """Replace the feature array by every feature kept by the correlation filter, scaled."""
        return rows.withColumn(features_col, self.scaled_expr(self.corr_kept, F.col(features_col)))

    # ----- report tables -------------------------------------------------------------------
    def impute_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.names[p], p, int(self.n_values[p]), self.medians[p], self.n_values[p] == 0)
            for p in range(len(self.names))
        ]
        return spark.createDataFrame(rows, "feature string, pos int, n_values bigint, median double, dropped boolean")

    def variance_table(self, spark: SparkSession) -> DataFrame:
        rows = [(self.names[p], float(self.variances[p]), p in set(self.var_kept)) for p in self.impute_kept]
        return spark.createDataFrame(rows, "feature string, variance double, kept boolean")

    def correlation_table(self, spark: SparkSession) -> DataFrame:
        vk = self.var_kept
        rows = []
        for a in range(len(vk)):
            for b in range(a + 1, len(vk)):
                rows.append((vk[a], vk[b], self.names[vk[a]], self.names[vk[b]], float(self.abs_r[a, b])))
        return spark.createDataFrame(
            rows, "pos_i int, pos_j int, feature_i string, feature_j string, abs_r double"
        )

    def correlation_filter_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                self.names[p],
                p in set(self.corr_kept),
                None if self.dropped_by.get(p) is None else self.names[self.dropped_by[p]],
            )
            for p in self.var_kept
        ]
        return spark.createDataFrame(rows, "feature string, kept boolean, dropped_by string")

    def robust_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.names[p], *map(float, self.quartiles[p]), float(self.scale(p))) for p in self.corr_kept
        ]
        return spark.createDataFrame(rows, "feature string, q1 double, median double, q3 double, iqr double")

    def mi_table(self, spark: SparkSession) -> DataFrame:
        rows = [(self.names[p], float(self.mi[p])) for p in self.corr_kept]
        return spark.createDataFrame(rows, "feature string, mi double")

    def mrmr_table(self, spark: SparkSession, k: int | None = None) -> DataFrame:
        chosen = self.ranking[: len(self.selected(k))]
        rows = [(r + 1, self.names[p], float(mi), float(score)) for r, (p, mi, score) in enumerate(chosen)]
        return spark.createDataFrame(rows, "rank int, feature string, mi double, score double")

    def selected_table(self, spark: SparkSession, k: int | None = None) -> DataFrame:
        rows = [
            (r + 1, self.names[p], float(self.medians[p]), float(self.center(p)), float(self.scale(p)))
            for r, p in enumerate(self.selected(k))
        ]
        return spark.createDataFrame(rows, "rank int, feature string, impute_median double, center double, scale double")

    def state_table(self, spark: SparkSession) -> DataFrame:
        """The whole fitted state as one small table keyed by (fit_id, pos)."""
        rank = {p: r + 1 for r, (p, _, _) in enumerate(self.ranking)}
        rows = []
        for p, name in enumerate(self.names):
            q = self.quartiles.get(p)
            rows.append(
                (
                    self.fit_id,
                    p,
                    name,
                    int(self.n_values[p]),
                    self.medians[p],
                    self.variances.get(p),
                    p in set(self.var_kept),
                    p in set(self.corr_kept),
                    None if q is None else float(q[1]),
                    None if q is None else float(self.scale(p)),
                    self.mi.get(p),
                    rank.get(p),
                )
            )
        return spark.createDataFrame(
            rows,
            "fit_id string, pos int, feature string, n_values bigint, impute_median double, variance double, "
            "variance_kept boolean, correlation_kept boolean, center double, scale double, mi double, mrmr_rank int",
        )

    @classmethod
    def from_state(cls, state: DataFrame) -> PreparationFit:
        """The fit that :meth:`state_table` describes, as far as transforms need it."""
        rows = sorted(state.collect(), key=lambda r: r["pos"])
        fit = cls(rows[0]["fit_id"], [r["feature"] for r in rows], [r["n_values"] for r in rows], [r["impute_median"] for r in rows])
        fit.corr_kept = [r["pos"] for r in rows if r["correlation_kept"]]
        # Centre and scale are the median and the distance of the outer quartiles.
        fit.quartiles = {r["pos"]: (0.0, r["center"], r["scale"]) for r in rows if r["scale"] is not None}
        ranked = sorted((r for r in rows if r["mrmr_rank"] is not None), key=lambda r: r["mrmr_rank"])
        fit.ranking = [(r["pos"], r["mi"], math.nan) for r in ranked]
        return fit


# ----- fitting ---------------------------------------------------------------------------------
#
# Every fitting step works on a table of training sets ``fit_id, row_id, label, features`` and
# keys its statistics by ``(fit_id, pos)``, so the folds of a cross-validation are fitted by one
# set of jobs rather than one set per fold.


def _class_sizes(train_sets: DataFrame) -> dict[str, dict[int, int]]:
    """Rows per training set and class."""
    sizes: dict[str, dict[int, int]] = {}
    for r in train_sets.groupBy("fit_id", F.col("label").cast("int").alias("label")).count().collect():
        sizes.setdefault(r["fit_id"], {})[r["label"]] = r["count"]
    return sizes


def _statistics(train_sets: DataFrame, n_features: int) -> list[dict]:
    return value_statistics(train_sets, n_features, {f: sum(c.values()) for f, c in _class_sizes(train_sets).items()})


def fit_imputers(train_sets: DataFrame, names: Sequence[str], found: list[dict] | None = None) -> dict[str, PreparationFit]:
    """Per fit and feature: exact training median (mean of the two middle values) and value count.

    ``found``, here and below: statistics of the features that are known already.
    """
    found = _statistics(train_sets, len(names)) if found is None else found
    fits: dict[str, PreparationFit] = {}
    for r in found:
        fit = fits.setdefault(r["fit_id"], PreparationFit(r["fit_id"], list(names), [0] * len(names), [None] * len(names)))
        fit.n_values[r["pos"]], fit.medians[r["pos"]] = r["n_values"], r["median"]
    return fits


def fit_imputer(train: DataFrame, names: Sequence[str], fit_id: str = "train") -> PreparationFit:
    """:func:`fit_imputers` for one training set."""
    return fit_imputers(train.withColumn("fit_id", F.lit(fit_id)), names)[fit_id]


def fit_variances(train_sets: DataFrame, fits: dict[str, PreparationFit], found: list[dict] | None = None) -> None:
    """Population variance per fit and imputed feature; keep features whose max exceeds their min."""
    found = _statistics(train_sets, len(next(iter(fits.values())).names)) if found is None else found
    for fit in fits.values():
        own = [r for r in found if r["fit_id"] == fit.fit_id and r["n_values"]]
        fit.variances = {r["pos"]: r["variance"] for r in own}
        fit.var_kept = [r["pos"] for r in own if r["varies"]]


def fit_variance(train: DataFrame, fit: PreparationFit) -> None:
    fit_variances(train.withColumn("fit_id", F.lit(fit.fit_id)), {fit.fit_id: fit})


def fit_correlations(train_sets: DataFrame, fits: dict[str, PreparationFit], threshold: float = CORR_THRESHOLD) -> None:
    """Absolute Pearson correlation of the variance-kept features, then the non-greedy filter.

    One pass over the rows adds up the products of all training sets; only the
    features x features results reach the driver.
    """
    found = correlations(train_sets, {f: (np.array(fit.var_kept, int), np.array([fit.medians[p] for p in fit.var_kept], float)) for f, fit in fits.items()})
    for f, fit in fits.items():
        r, vk = found[f], fit.var_kept
        kept, dropped_by = [], {}
        for j, pj in enumerate(vk):
            earlier = [i for i in range(j) if r[i, j] > threshold]
            dropped_by[pj] = vk[earlier[0]] if earlier else None
            if not earlier:
                kept.append(pj)
        fit.abs_r, fit.corr_kept, fit.dropped_by = r, kept, dropped_by


def fit_correlation(train: DataFrame, fit: PreparationFit, threshold: float = CORR_THRESHOLD) -> None:
    fit_correlations(train.withColumn("fit_id", F.lit(fit.fit_id)), {fit.fit_id: fit}, threshold)


def fit_robust_scales(train_sets: DataFrame, fits: dict[str, PreparationFit], found: list[dict] | None = None) -> None:
    """Quartiles (linear interpolation) per fit of the imputed values of the correlation-kept features."""
    found = _statistics(train_sets, len(next(iter(fits.values())).names)) if found is None else found
    for fit in fits.values():
        kept = set(fit.corr_kept)
        fit.quartiles = {r["pos"]: (r["q1"], r["q2"], r["q3"]) for r in found if r["fit_id"] == fit.fit_id and r["pos"] in kept}


def fit_robust_scale(train: DataFrame, fit: PreparationFit) -> None:
    fit_robust_scales(train.withColumn("fit_id", F.lit(fit.fit_id)), {fit.fit_id: fit})


def _digamma_int(n: Column) -> Column:
    """Digamma of a positive integer column: exact harmonic sums below 12, asymptotic series above."""
    table = [-EULER_GAMMA + sum(1.0 / j for j in range(1, m)) for m in range(1, 13)]
    x = n.cast("double")
    series = F.log(x) - 1 / (2 * x) - 1 / (12 * x * x) + 1 / (120 * x**4) - 1 / (252 * x**6)
    return F.when(n <= 12, F.element_at(F.array(*[F.lit(v) for v in table]), n.cast("int"))).otherwise(series)


def mutual_information(
    scaled_long: DataFrame, labels: DataFrame, seed: int = 42, neighbours: int = MI_NEIGHBOURS, keys: Sequence[str] = ()
) -> DataFrame:
    """Nearest-neighbour mutual information of each feature with a binary label (Ross 2014).

    ``scaled_long``: ``row_id, pos, x``; ``labels``: ``row_id, label``. Values
    are scaled to unit variance, quantised to integers with a hashed jitter that
    separates ties, and ranked per (feature, class) and per feature with
    :func:`running_totals`; neighbour distances come from equi-joins on rank,
    so no feature is ever sorted in a single task. Extra ``keys`` (such as a
    fit id) are carried through every grouping. Returns ``keys..., pos, mi``.
    """
    keys = list(keys)
    fk = keys + ["pos"]
    d = scaled_long.join(labels, keys + ["row_id"])
    sd = d.groupBy(*fk).agg(F.avg("x").alias("_mean"), F.stddev_pop("x").alias("_sd"), F.count("*").alias("_rows"))
    # There are far more places than rows between two quanta, so a value may repeat in all of them.
    places = F.col("_rows") * JITTER_STEPS
    jitter = F.pmod(F.xxhash64(F.lit(seed), F.col("row_id"), F.col("pos")), places)
    z = (F.col("x") - F.col("_mean")) / F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0))
    quantum = F.round(z * 2.0**QUANT_BITS).cast("decimal(18,0)")
    pts = d.join(sd, fk).select(
        *keys,
        "row_id",
        "pos",
        F.col("label").cast("int").alias("label"),
        (quantum * places.cast("decimal(18,0)") + jitter).cast("decimal(32,0)").alias("q"),
    )
    n_class = pts.groupBy(*fk, "label").agg(F.count("*").alias("n_c"))
    pts = pts.join(n_class, fk + ["label"]).where(F.col("n_c") > 1)
    pts = pts.withColumn("k", F.least(F.lit(neighbours), F.col("n_c") - 1))

    # Rank within (feature, class); neighbours sit at ranks idx +/- 1..k.
    ranked = running_totals(pts.withColumn("_one", F.lit(1)), fk + ["label"], "q", ["_one"], index="idx").select(
        *keys, "row_id", "pos", "label", "q", "k", "n_c", "idx"
    )
    offsets = F.explode(F.array(*[F.lit(o) for o in range(-neighbours, neighbours + 1) if o != 0]))
    probes = ranked.select(*keys, "row_id", "pos", "label", "q", "k", "idx", offsets.alias("_o")).select(
        *keys, "row_id", "pos", "label", "q", "k", (F.col("idx") + F.col("_o")).alias("nidx")
    )
    other = ranked.select(*keys, "pos", "label", F.col("idx").alias("nidx"), F.col("q").alias("nq"))
    dist = probes.join(other, fk + ["label", "nidx"]).groupBy(*keys, "row_id", "pos", "label", "q", "k").agg(
        F.array_sort(F.collect_list(F.abs(F.col("q") - F.col("nq")))).alias("_d")
    )
    radius = dist.select(
        *keys, "row_id", "pos", "q", "k", F.greatest(F.element_at("_d", F.col("k").cast("int")), F.lit(1)).alias("r")
    )

    # m = points with |q_j - q| < r: count(q_j < q + r) - count(q_j <= q - r), over all classes.
    none_id = F.lit(None).cast("long").alias("row_id")
    keyed = pts.select(*fk, (F.col("q") * 4 + 1).alias("key"), F.lit(1).alias("w"), none_id, F.lit(None).cast("string").alias("side"))
    hi = radius.select(*fk, ((F.col("q") + F.col("r")) * 4).alias("key"), F.lit(0).alias("w"), "row_id", F.lit("hi").alias("side"))
    lo = radius.select(*fk, ((F.col("q") - F.col("r")) * 4 + 2).alias("key"), F.lit(0).alias("w"), "row_id", F.lit("lo").alias("side"))
    counted = running_totals(keyed.unionByName(hi).unionByName(lo), fk, "key", ["w"]).where(F.col("side").isNotNull())
    m = counted.groupBy(*keys, "row_id", "pos").agg(
        (F.max(F.when(F.col("side") == "hi", F.col("cum_w"))) - F.max(F.when(F.col("side") == "lo", F.col("cum_w")))).alias("m")
    )
    per_row = radius.join(m, keys + ["row_id", "pos"]).join(pts.select(*keys, "row_id", "pos", "n_c"), keys + ["row_id", "pos"])
    agg = per_row.groupBy(*fk).agg(
        F.count("*").alias("N"),
        F.avg(_digamma_int(F.col("k"))).alias("_pk"),
        F.avg(_digamma_int(F.col("n_c"))).alias("_pn"),
        F.avg(_digamma_int(F.col("m"))).alias("_pm"),
    )
    mi = _digamma_int(F.col("N")) + F.col("_pk") - F.col("_pn") - F.col("_pm")
    return agg.select(*fk, F.greatest(mi, F.lit(0.0)).alias("mi"))


def fit_mutual_informations(
    train_sets: DataFrame, fits: dict[str, PreparationFit], seed: int = 42, found: list[dict] | None = None
) -> None:
    """Mutual information per fit of every correlation-kept feature, on imputed training values."""
    found = _statistics(train_sets, len(next(iter(fits.values())).names)) if found is None else found
    kept = {f: set(fit.corr_kept) for f, fit in fits.items()}
    if any("counts" in r for r in found):
        own = {f: [r for r in found if r["fit_id"] == f and r["pos"] in kept[f]] for f in fits}
        mi = neighbour_information(train_sets, own, _class_sizes(train_sets), seed, MI_NEIGHBOURS)
    else:
        mi = {(r["fit_id"], r["pos"]): r["mi"] or 0.0 for r in found}
    for f, fit in fits.items():
        fit.mi = {p: mi.get((f, p), 0.0) for p in fit.corr_kept}


def fit_mutual_information(train: DataFrame, fit: PreparationFit, seed: int = 42) -> None:
    fit_mutual_informations(train.withColumn("fit_id", F.lit(fit.fit_id)), {fit.fit_id: fit}, seed)


def mrmr_order(fit: PreparationFit, max_k: int | None = None) -> list[tuple[int, float, float]]:
    """Greedy mRMR over the correlation-kept features: ``(pos, mi, score)`` in selection order.

    A ranking for a large ``k`` holds every smaller ``k`` as a prefix, so one
    ranking serves all parameter values.
    """
    cand = list(fit.corr_kept)
    if not cand:
        return []
    idx = {p: fit.var_kept.index(p) for p in cand}
    mi = np.array([fit.mi.get(p, 0.0) for p in cand])
    max_k = len(cand) if max_k is None else max(1, min(max_k, len(cand)))
    first = int(np.argmax(mi))  # ties: the lowest position
    chosen = [first]
    out = [(cand[first], float(mi[first]), float(mi[first]))]
    red_sum = np.zeros(len(cand))
    while len(chosen) < max_k:
        last = cand[chosen[-1]]
        red_sum += np.array([fit.abs_r[idx[p], idx[last]] for p in cand])
        score = mi - red_sum / len(chosen)
        score[chosen] = -np.inf
        best = int(np.argmax(score))
        chosen.append(best)
        out.append((cand[best], float(mi[best]), float(score[best])))
    return out


def _neighbour_information(q: np.ndarray, label: np.ndarray, neighbours: int) -> float:
    """:func:`mutual_information` of one feature given its distinct integer values."""
    sizes = np.bincount(label, minlength=2)
    used = sizes[label] > 1
    q, label = q[used], label[used]
    if not len(q):
        return 0.0
    digamma = np.r_[np.nan, np.cumsum(np.r_[-EULER_GAMMA, 1 / np.arange(1, len(q) + 1)])]
    every, total = np.sort(q), 0.0
    for own in (np.sort(q[label == c]) for c in np.unique(label)):
        k = min(neighbours, len(own) - 1)
        around = np.full((len(own), 2 * k), np.iinfo(np.int64).max)
        for o in range(1, k + 1):
            gap = own[o:] - own[:-o]
            around[o:, 2 * o - 2], around[:-o, 2 * o - 1] = gap, gap
        radius = np.maximum(np.partition(around, k - 1, 1)[:, k - 1], 1)
        within = np.searchsorted(every, own + radius, "left") - np.searchsorted(every, own - radius, "right")
        total += len(own) * (digamma[k] - digamma[len(own)]) - digamma[within].sum()
    return max(0.0, float(digamma[len(q)] + total / len(q)))


def feature_statistics(train_sets: DataFrame, seed: int, with_selection: bool) -> DataFrame:
    """All statistics of single features, from one grouping of the cells by training set and feature.

    For training sets of at most ``GROUPED_ROWS`` rows. Returns ``fit_id, pos,
    n_values, median, variance, varies, q1, q2, q3, mi``.
    """
    hashed = F.xxhash64(F.lit(seed), "row_id", "pos").alias("jitter")
    cells = train_sets.select("fit_id", "row_id", F.col("label").cast("int").alias("label"), F.posexplode("features").alias("pos", "x"))

    def describe(table: pa.Table) -> pa.Table:
        x, label = table["x"].to_numpy().astype(float), table["label"].to_numpy()
        known = ~np.isnan(x)
        row = {"fit_id": table["fit_id"][0].as_py(), "pos": table["pos"][0].as_py(), "n_values": int(known.sum())}
        if known.any():
            median = float(np.quantile(x[known], 0.5))
            x = np.where(known, x, median)
            row |= {"median": median, "variance": float(x.var()), "varies": bool(x.max() > x.min())}
            row |= dict(zip(("q1", "q2", "q3"), map(float, np.quantile(x, (0.25, 0.5, 0.75)))))
            if with_selection and row["varies"]:
                scaled = (x - row["q2"]) / ((row["q3"] - row["q1"]) or 1.0)
                places = len(x) * JITTER_STEPS
                quantum = np.rint((scaled - scaled.mean()) / (scaled.std() or 1.0) * 2.0**QUANT_BITS).astype(np.int64)
                row["mi"] = _neighbour_information(quantum * places + table["jitter"].to_numpy() % places, label, MI_NEIGHBOURS)
        return pa.Table.from_pylist([row], schema)

    numbers = ["median", "variance", "q1", "q2", "q3", "mi"]
    schema = pa.schema([("fit_id", pa.string()), ("pos", pa.int32()), ("n_values", pa.int64()), ("varies", pa.bool_()), *[(c, pa.float64()) for c in numbers]])
    kinds = "fit_id string, pos int, n_values long, varies boolean, " + ", ".join(f"{c} double" for c in numbers)
    return cells.select("fit_id", "pos", "label", "x", hashed).groupBy("fit_id", "pos").applyInArrow(describe, kinds)


def fit_preparations(
    train_sets: DataFrame,
    names: Sequence[str],
    threshold: float = CORR_THRESHOLD,
    max_k: int | None = None,
    seed: int = 42,
    with_selection: bool = True,
    upto: str = "selection",
) -> dict[str, PreparationFit]:
    """Fit every stage for every training set of ``fit_id, row_id, label, features`` in one pass per stage.

    ``upto`` names the last stage to fit: ``impute``, ``variance``, ``correlation``,
    ``scale`` or ``selection``. Up to ``GROUPED_ROWS`` rows a training set, the
    statistics of single features come from one grouping by feature; beyond, from
    passes that count (:mod:`leakguard.operators.feature_values`), so that no task
    holds a whole feature and ``train_sets`` should come from stored rows. Both give the same.
    """
    stage = STAGES.index(upto if with_selection or upto != "selection" else "scale")
    sets = train_sets.select("fit_id", "row_id", "label", "features")
    sizes = {r["fit_id"]: r["count"] for r in sets.groupBy("fit_id").count().collect()}
    grouped = bool(sizes) and max(sizes.values()) <= GROUPED_ROWS
    if grouped:
        sets = sets.cache()
        found = sorted((r.asDict() for r in feature_statistics(sets, seed, stage == 4).collect()), key=lambda r: r["pos"])
    else:
        found = value_statistics(sets, len(names), sizes)
    fits = fit_imputers(sets, names, found)
    if stage >= 1:
        fit_variances(sets, fits, found)
    if stage >= 2:
        fit_correlations(sets, fits, threshold)
    if stage >= 3:
        fit_robust_scales(sets, fits, found)
    if stage >= 4:
        fit_mutual_informations(sets, fits, seed, found)
        for fit in fits.values():
            fit.ranking = mrmr_order(fit, max_k)
    if grouped:
        sets.unpersist()
    return fits


def fit_preparation(
    train: DataFrame,
    names: Sequence[str],
    fit_id: str = "train",
    threshold: float = CORR_THRESHOLD,
    max_k: int | None = None,
    seed: int = 42,
    with_selection: bool = True,
    upto: str = "selection",
) -> PreparationFit:
    """Fit the stages up to ``upto`` on one training set (``row_id, label, features``) in the fixed order."""
    sets = train.select("row_id", "label", "features").withColumn("fit_id", F.lit(fit_id))
    return fit_preparations(sets, names, threshold, max_k, seed, with_selection, upto)[fit_id]


def fold_training_sets(rows: DataFrame, fold_col: str = "fold", prefix: str = "fold") -> DataFrame:
    """Every row once per training set it belongs to: fit ``<prefix>_<i>`` holds all folds but ``i``."""
    k = rows.agg(F.max(fold_col)).first()[0]
    others = F.filter(F.sequence(F.lit(1), F.lit(int(k))), lambda i: i != F.col(fold_col))
    return rows.withColumn("_f", F.explode(others)).withColumn(
        "fit_id", F.concat(F.lit(f"{prefix}_"), F.col("_f").cast("string"))
    ).drop("_f")

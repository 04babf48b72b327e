"""Statistics of every feature of a training set that is too large for one task to hold a feature.

Rows stay where they are. Each pass over them returns sums and counts, so the
shuffled data does not grow with the rows: counts below a few edge values tell
between which edges a quantile lies, and only the values there are gathered. Only
neighbour distances need sorted values; these are dealt once, as packed integers,
into ranges of bounded size.

All functions take training sets ``fit_id, row_id, label, features`` and read them
several times, so these should come from stored rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES = 127
#: Rows that the edges are taken from. They only decide how evenly values are dealt.
EDGE_ROWS = 5_000
#: Values of a feature that one task sorts, unless there are more than ``MOST_RANGES`` times as many.
RANGE_ROWS = 100_000
MOST_RANGES = 128
QUARTILES = (0.25, 0.5, 0.75)
QUANT_BITS = 24
JITTER_STEPS = 4096  # for each row of a feature
#: Values are coded as integers below ``LARGEST``; ``FAR`` is beyond all of them, and sums of both fit in 64 bits.
LARGEST = 1 << 59
FAR = 3 << 61


def row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.RecordBatch]]:
    """The rows of each training set in a batch: its id, their features (NaN where missing), and the rows."""
    for batch in batches:
        ids = batch["fit_id"].dictionary_encode()
        for i, fit_id in enumerate(ids.dictionary.to_pylist()):
            rows = batch if len(ids.dictionary) == 1 else batch.filter(pa.array(ids.indices.to_numpy() == i))
            yield fit_id, matrix(rows["features"]).astype(float, copy=False), rows


def matrix(arrays: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _summed(sets: DataFrame, add: Callable[[str, np.ndarray, pa.RecordBatch], Iterable[np.ndarray]]) -> dict[tuple[str, int], np.ndarray]:
    """Sums over all rows of the vectors that ``add(fit_id, features, rows)`` gives for a block, by ``(fit_id, number)``.

    Whole numbers come back with a rounding error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}
        for fit_id, X, rows in row_blocks(batches):
            for number, vector in enumerate(add(fit_id, X, rows)):
                if len(vector):
                    totals[fit_id, number] = totals.get((fit_id, number), 0) + vector
        columns = [[f for f, _ in totals], [n for _, n in totals], [v.astype(float) for v in totals.values()]]
        kinds = [pa.string(), pa.int32(), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["fit_id", "number", "part"])

    parts = sets.mapInArrow(run, "fit_id string, number int, part array<double>")
    found = parts.groupBy("fit_id", "number").agg(Summarizer.sum(array_to_vector("part")).alias("part")).collect()
    return {(r["fit_id"], r["number"]): r["part"].toArray() for r in found}


def value_edges(sets: DataFrame, n_features: int, rows: int) -> np.ndarray:
    """``EDGES`` ascending values of each feature, with about as many rows between any two."""
    sample = sets.sample(min(1.0, EDGE_ROWS / max(1, rows)), 7)
    cells = sample.select(F.posexplode("features").alias("pos", "x")).where("x is not null")
    shares = [i / (EDGES + 1) for i in range(1, EDGES + 1)]
    edges = np.zeros((n_features, EDGES))
    for r in cells.groupBy("pos").agg(F.percentile_approx("x", shares, 20 * EDGES).alias("edges")).collect():
        edges[r["pos"]] = r["edges"]
    return edges


def interpolated(low: float, high: float, share: float) -> float:
    """The value at ``share`` of the way, rounded as in ``numpy.quantile``."""
    return low + (high - low) * share if share < 0.5 else high - (high - low) * (1 - share)


def value_statistics(sets: DataFrame, n_features: int, sizes: dict[str, int]) -> list[dict]:
    """Exact statistics of every feature and training set, missing values counting as the median.

    Per feature: ``fit_id, pos, n_values, median, variance, varies, q1, q2, q3``; only the
    first three where no value is known. ``counts`` holds the edges and how many
    values lie below and up to each, ``mean`` and ``span`` the mean and the largest distance from it.
    """
    edges = value_edges(sets, n_features, sum(sizes.values()))
    middle = edges[:, EDGES // 2]

    def count(fit_id: str, X: np.ndarray, rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        known = len(X) - np.isnan(X).sum(0)
        for column, n, edge, centre in zip(np.sort(np.ascontiguousarray(X.T)), known, edges, middle):
            x = column[:n] - centre
            yield np.r_[n, x.sum(), x @ x, np.searchsorted(column[:n], edge, "left"), np.searchsorted(column[:n], edge, "right")]

    counted = _summed(sets.select("fit_id", "features"), count)
    found, wanted = {}, {}
    for (fit_id, pos), sums in counted.items():
        n, rows = round(sums[0]), sizes[fit_id]
        row = found[fit_id, pos] = {"fit_id": fit_id, "pos": pos, "n_values": n, "median": None}
        if n:
            row |= {"counts": (edges[pos], *np.rint(sums[3:]).reshape(2, -1).astype(np.int64)), "sums": sums[1:3]}
            ranks = {(n - 1) // 2, n // 2, 0, n - 1} | {r for q in QUARTILES for r in _around(q, n, rows)} - {None}
            wanted[fit_id, pos] = sorted(ranks)
    values = _values_at(sets, {key: found[key]["counts"] for key in wanted}, wanted)
    for (fit_id, pos), own in values.items():
        row, rows = found[fit_id, pos], sizes[fit_id]
        n, (total, squares) = row["n_values"], row.pop("sums")
        median = row["median"] = interpolated(own[(n - 1) // 2], own[n // 2], 0.5)
        shift, missing = median - middle[pos], rows - n
        mean = (total + missing * shift) / rows
        low, high = own[0], own[n - 1]
        row["varies"], row["mean"] = bool(high > low), mean + middle[pos]
        row["span"] = max(high - row["mean"], row["mean"] - low)
        row["variance"] = max(0.0, float((squares + missing * shift * shift) / rows - mean * mean)) if row["varies"] else 0.0
        for name, q in zip(("q1", "q2", "q3"), QUARTILES):
            at = [median if r is None else own[r] for r in _around(q, n, rows)]
            row[name] = float(interpolated(*at, q * (rows - 1) % 1))
    return sorted(found.values(), key=lambda r: (r["fit_id"], r["pos"]))


def _around(q: float, known: int, rows: int) -> tuple[int | None, int | None]:
    """Places among the known values of the two values around quantile ``q`` of all rows; None is a missing one.

    Missing values count as the median, so they lie behind the lower middle one.
    """
    low = math.floor(q * (rows - 1))
    half, missing = (known - 1) // 2, rows - known
    places = [low, min(low + 1, rows - 1)]
    return tuple(r if r <= half else None if r <= half + missing else r - missing for r in places)


def _values_at(sets: DataFrame, counts: dict, ranks: dict) -> dict[tuple[str, int], dict[int, float]]:
    """The values at the given ``ranks`` (from 0) of the known values of each training set and feature."""
    values: dict[tuple[str, int], dict[int, float]] = {key: {} for key in ranks}
    gaps: dict[str, dict[tuple[int, int], list[int]]] = {}
    for (fit_id, pos), own in ranks.items():
        edge, below, upto = counts[fit_id, pos]
        for rank in own:
            i = int(np.searchsorted(upto, rank, "right"))
            if i < EDGES and below[i] <= rank:
                values[fit_id, pos][rank] = float(edge[i])
            else:
                gaps.setdefault(fit_id, {}).setdefault((pos, i), []).append(rank)
    bounds = {f: {(p, i): (counts[f, p][0][i - 1] if i else -np.inf, counts[f, p][0][i] if i < EDGES else np.inf) for p, i in own} for f, own in gaps.items()}
    first = {f: {(p, i): int(counts[f, p][2][i - 1]) if i else 0 for p, i in own} for f, own in gaps.items()}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_id, X, _ in row_blocks(batches):
            columns, found = np.ascontiguousarray(X.T), []
            for (pos, i), (low, high) in bounds.get(fit_id, {}).items():
                x = columns[pos]
                x = x[(x > low) & (x < high)]
                if len(x):
                    found.append((fit_id, pos, i, x.tobytes()))
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], k) for c, k in enumerate(kinds)], ["fit_id", "pos", "gap", "x"])

    def pick(key: tuple, table: pa.Table) -> pa.Table:
        fit_id, pos, gap = (k.as_py() for k in key)
        x = np.sort(np.frombuffer(b"".join(table["x"].to_pylist())))
        own = np.array(gaps[fit_id][pos, gap])
        return pa.table({"fit_id": [fit_id] * len(own), "pos": pa.array([pos] * len(own), pa.int32()), "rank": own, "x": x[own - first[fit_id][pos, gap]]})

    if gaps:
        parts = sets.select("fit_id", "features").mapInArrow(gather, "fit_id string, pos int, gap int, x binary")
        for r in parts.groupBy("fit_id", "pos", "gap").applyInArrow(pick, "fit_id string, pos int, rank long, x double").collect():
            values[r["fit_id"], r["pos"]][r["rank"]] = r["x"]
    return values


def correlations(sets: DataFrame, columns: dict[str, tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """Absolute Pearson correlations of the ``(positions, medians)`` of every training set, from one pass over the rows.

    Missing values count as the median. Constant features correlate with nothing.
    """

    def products(fit_id: str, X: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        kept, medians = columns[fit_id]
        D = np.column_stack([np.nan_to_num(X[:, kept] - medians, nan=0.0), np.ones(len(X))])
        return D.T @ D

    sums, out = _summed(sets.select("fit_id", "features"), products), {}
    for fit_id, (kept, _) in columns.items():
        G = np.array([sums[fit_id, i] for i in range(len(kept) + 1)])
        mean = G[-1, :-1] / G[-1, -1]
        cov = G[:-1, :-1] / G[-1, -1] - np.outer(mean, mean)
        with np.errstate(divide="ignore", invalid="ignore"):
            sd = np.sqrt(np.diag(cov))
            out[fit_id] = np.nan_to_num(np.abs(cov / np.outer(sd, sd)), nan=0.0, posinf=0.0)
    return out


# ----- nearest-neighbour mutual information -----------------------------------------------------


def digamma(n: np.ndarray) -> np.ndarray:
    """Digamma of positive numbers: the asymptotic series, eight steps up."""
    n = np.asarray(n, float)
    x = n + 8
    return np.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6) - sum(1 / (n + i) for i in range(8))


def neighbour_distances(q: np.ndarray, k: int) -> np.ndarray:
    """Distance of each of the sorted integers to its ``k``-th nearest other one; huge where there are too few."""
    padded = np.r_[[-FAR] * k, q, [FAR] * k]
    n = len(q)
    spans = [np.maximum(q - padded[k - j : k - j + n], padded[2 * k - j : 2 * k - j + n] - q) for j in range(k + 1)]
    return np.maximum(np.minimum.reduce(spans), 1)


class CodedValues:
    """Integers for the values of one training set: far finer than the values' spread, with a jitter that separates ties.

    ``cuts`` deal each feature into ranges of about equal size, ties too.
    """

    def __init__(self, stats: list[dict], classes: dict[int, int], neighbours: int):
        rows = sum(classes.values())
        self.pos = np.array([r["pos"] for r in stats])
        self.median, self.mean = (np.array([r[name] for r in stats]) for name in ("median", "mean"))
        self.unit = np.sqrt([r["variance"] for r in stats]) / 2.0**QUANT_BITS
        self.unit[self.unit == 0] = 1.0
        largest = np.array([r["span"] for r in stats]) / self.unit + 2
        self.places = np.maximum(1, np.minimum(rows * JITTER_STEPS, LARGEST / largest)).astype(np.int64)
        self.sizes = {c: n for c, n in classes.items() if n > 1}
        self.near = {c: min(neighbours, n - 1) for c, n in self.sizes.items()}
        ranges = min(MOST_RANGES, math.ceil(rows / RANGE_ROWS))
        self.cuts = np.array([self._cuts(i, r, rows, ranges) for i, r in enumerate(stats)]).reshape(len(stats), ranges - 1)

    def _cuts(self, i: int, row: dict, rows: int, ranges: int) -> np.ndarray:
        edge, below, upto = row["counts"]
        missing, half = rows - row["n_values"], (row["n_values"] + 1) // 2
        at, low, high = edge, below + missing * (edge > row["median"]), upto + missing * (edge >= row["median"])
        if missing and not (edge == row["median"]).any():
            place = np.searchsorted(edge, row["median"])
            at, low, high = np.insert(at, place, row["median"]), np.insert(low, place, half), np.insert(high, place, half + missing)
        code = np.rint((at - self.mean[i]) / self.unit[i]) * self.places[i]
        ends = row["span"] / self.unit[i] * self.places[i]
        codes = np.r_[-ends, np.stack([code, code + self.places[i]], 1).ravel(), ends]
        counts = np.r_[0, np.stack([low, high], 1).ravel(), rows]
        return np.sort(np.interp(rows * np.arange(1, ranges) / ranges, np.maximum.accumulate(counts), codes).astype(np.int64))

    def sorted_codes(self, X: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        """Codes of each feature's values in ascending order, the class in the lowest bit."""
        label = rows["label"].to_numpy().astype(np.int64)
        used = np.isin(label, list(self.sizes))
        x = X[used][:, self.pos]
        code = np.rint((np.where(np.isnan(x), self.median, x) - self.mean) / self.unit).astype(np.int64) * self.places + matrix(rows["jitter"])[used][:, self.pos] % self.places
        return np.sort(np.ascontiguousarray((2 * code + label[used, None]).T))


def neighbour_information(
    sets: DataFrame, stats: dict[str, list[dict]], classes: dict[str, dict[int, int]], seed: int, neighbours: int
) -> dict[tuple[str, int], float]:
    """Nearest-neighbour mutual information (Ross 2014) of features with a label of 0 or 1, by training set and position.

    ``stats`` are the :func:`value_statistics` of the features to judge, ``classes`` the rows of each class. A task
    judges the values of one range whose neighbours all lie in it. The few others, at most ``neighbours`` of a
    class at each end, are judged from the ends of all ranges and one more count over the rows.
    """
    coded = {f: CodedValues(own, classes[f], neighbours) for f, own in stats.items() if own}
    width = 1 + max((int(c.pos.max()) for c in coded.values()), default=0)
    jitter = F.array(*[F.xxhash64(F.lit(seed), "row_id", F.lit(p)) for p in range(width)])
    rows = sets.select("fit_id", F.col("label").cast("int").alias("label"), "features", jitter.alias("jitter")).where(F.col("fit_id").isin(list(coded)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_id, X, own in row_blocks(batches):
            values = coded[fit_id]
            codes = values.sorted_codes(X, own)
            n, ranges = codes.shape[1], values.cuts.shape[1] + 1
            ends = np.array([np.r_[np.searchsorted(c, 2 * cut), n] for c, cut in zip(codes, values.cuts)]) + n * np.arange(len(codes))[:, None]
            offsets = pa.py_buffer(np.r_[0, ends.ravel() * 8].astype(np.int32))
            cells = pa.Array.from_buffers(pa.binary(), ends.size, [None, offsets, pa.py_buffer(codes)])
            number, part = np.repeat(np.arange(len(codes), dtype=np.int32), ranges), np.tile(np.arange(ranges, dtype=np.int32), len(codes))
            batch = pa.RecordBatch.from_arrays([pa.array([fit_id] * ends.size, pa.string()), pa.array(number), pa.array(part), cells], ["fit_id", "number", "part", "cells"])
            yield batch.filter(pa.array(np.diff(ends.ravel(), prepend=0) > 0))

    def judge(key: tuple, table: pa.Table) -> pa.Table:
        fit_id, number, part = (k.as_py() for k in key)
        values = coded[fit_id]
        limits = np.r_[-(1 << 62), values.cuts[number], 1 << 62]
        low, high = limits[part], limits[part + 1]
        cells = np.sort(np.frombuffer(b"".join(table["cells"].to_pylist()), np.int64))
        every, total, ends, left = cells >> 1, 0.0, [], []
        for label, k in values.near.items():
            own = every[cells & 1 == label]
            radius = neighbour_distances(own, k)
            done = (own - radius >= low - 1) & (own + radius <= high)
            q, r = own[done], radius[done]
            total += digamma(np.searchsorted(every, q + r, "left") - np.searchsorted(every, q - r, "right")).sum()
            place = np.arange(len(own))
            outer = (np.minimum(place, place[::-1]) < 2 * k) & (len(values.cuts[number]) > 0)
            ends += (2 * own[outer] + label).tolist()
            left += (~done[outer]).tolist()
        return pa.Table.from_pylist([{"fit_id": fit_id, "number": number, "total": float(total), "ends": ends, "left": left}], schema)

    schema = pa.schema([("fit_id", pa.string()), ("number", pa.int32()), ("total", pa.float64()), ("ends", pa.list_(pa.int64())), ("left", pa.list_(pa.bool_()))])
    dealt = rows.mapInArrow(deal, "fit_id string, number int, part int, cells binary").groupBy("fit_id", "number", "part")
    totals: dict[tuple[str, int], float] = {}
    ends: dict[tuple[str, int], list[np.ndarray]] = {}
    for r in dealt.applyInArrow(judge, "fit_id string, number int, total double, ends array<long>, left array<boolean>").collect():
        key = r["fit_id"], r["number"]
        totals[key] = totals.get(key, 0.0) + r["total"]
        ends.setdefault(key, []).append(np.array([r["ends"], r["left"]], np.int64))

    windows: dict[tuple[str, int], np.ndarray] = {}
    for key, parts in ends.items():
        cells, left = np.concatenate(parts, 1)
        order = np.argsort(cells)
        cells, left, found = cells[order], left[order] == 1, []
        for label, k in coded[key[0]].near.items():
            own = cells & 1 == label
            q = cells[own] >> 1
            r = neighbour_distances(q, k)
            found.append(np.stack([q - r + 1, q + r])[:, left[own]])
        windows[key] = np.concatenate(found, 1)

    def count(fit_id: str, X: np.ndarray, own: pa.RecordBatch) -> Iterator[np.ndarray]:
        for number, codes in enumerate(coded[fit_id].sorted_codes(X, own)):
            yield np.searchsorted(codes, 2 * windows.get((fit_id, number), codes[:0]).ravel())

    if any(w.size for w in windows.values()):
        for key, below in _summed(rows, count).items():
            first, last = np.rint(below).reshape(2, -1)
            totals[key] += digamma(last - first).sum()
    out = {}
    for (fit_id, number), total in totals.items():
        values = coded[fit_id]
        n = sum(values.sizes.values())
        own = sum(m * (digamma(values.near[c]) - digamma(m)) for c, m in values.sizes.items())
        out[fit_id, int(values.pos[number])] = max(0.0, float(digamma(n) + (own - total) / n))
    return out

"""Neighbour search and conversation collapse against brute force."""

from __future__ import annotations

import numpy as np

from leakguard.llm.conversations import maximal_conversations, render_conversations
from leakguard.llm.neighbours import nearest_neighbours


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((1500, 16))
    data[700:] = data[:800] + 0.1 * rng.standard_normal((800, 16))
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, []), (-5, [None] * 16)]
    table = spark.createDataFrame([*enumerate(data.tolist()), *odd, (7, data[7].tolist())], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id % 50 = 0 or vec_id < 0")).toPandas()
    hits = []
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((data - data[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits.append(len(set(np.argsort(distance)[:10]) & set(own.vec_id)) / 10)
        assert np.allclose(own.sort_values("rank").score, distance[own.sort_values("rank").vec_id])
    assert len(hits) == 30 and np.mean(hits) >= 0.9
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_snapshots_collapse(spark):
    # Invented chat turns: 1 is a snapshot of 2, 3 equals 2, and 4 starts differently.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "hello"), (3, 0, "user", "hi"), (3, 1, "bot", "hello")]
    turns += [(4, 0, "bot", "hi"), (5, 0, None, None), (2, 1, "bot", "hello"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in render_conversations(maximal_conversations(table), template="%s:%s;").collect()}
    assert {i: (r.n_turns, r.copies, r.rendered) for i, r in rows.items()} == {
        2: (2, 2, "user:hi;bot:hello;"),
        4: (1, 1, "bot:hi;"),
        5: (1, 1, ":;"),
    }
    assert maximal_conversations(table.limit(0)).count() == 0

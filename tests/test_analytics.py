"""Analyses without a SQL statement, checked against brute-force versions."""

import datetime as dt

import numpy as np
import pytest

from cyclestats.operators import network
from cyclestats.operators.cleaning import clean_trips
from tests.rows import trip, trips_df


def dense_pagerank(pairs, d=0.85):
    ids = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    ix = {s: i for i, s in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in pairs:
        if a != b:
            w[ix[a], ix[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (p.T @ r + r[out == 0].sum() / n)
    return {s: r[ix[s]] for s in ids}, {s: out[ix[s]] for s in ids}


def test_pagerank_small_graph(spark, tmp_path):
    # A chain into a dangling station, a loop trip and a two-way pair.
    edges = [("A", "B", 3), ("B", "C", 1), ("A", "C", 1), ("D", "D", 4), ("D", "A", 2), ("C", "E", 1)]
    rows = []
    for a, b, c in edges:
        rows += [trip(ride_id=f"{a}{b}{i}", start_station_id=a, end_station_id=b) for i in range(c)]
    got = {r.station_id: (r.rank, r.out_trips)
           for r in network.flow_rank(trips_df(spark, rows), str(tmp_path / "pr")).collect()}
    want, out = dense_pagerank(edges)
    assert set(got) == set(want)
    for s in want:
        assert abs(got[s][0] - want[s]) < 1e-10
        assert got[s][1] == out[s]
    assert abs(sum(v for v, _ in got.values()) - 1) < 1e-12


def test_pagerank_by_blocks_without_a_query_per_step(spark, tmp_path):
    # Thirty invented stations with three destinations each, in blocks of about ten edges.
    edges = [(f"s{i}", f"s{(i * k + k) % 30}", k) for i in range(30) for k in (2, 3, 7)]
    rows = [trip(ride_id=f"{a}{b}{i}", start_station_id=a, end_station_id=b) for a, b, c in edges for i in range(c)]
    store = spark._jsparkSession.sharedState().statusStore()
    before = store.executionsCount()
    ranks = network.flow_rank(trips_df(spark, rows), str(tmp_path / "pr"), steps_per_job=5, block_edges=10)
    assert store.executionsCount() - before <= 8
    want, _ = dense_pagerank(edges)
    got = {r.station_id: r.rank for r in ranks.collect()}
    assert set(got) == set(want) and max(abs(got[s] - want[s]) for s in want) < 1e-10


def test_ranks_that_still_change_are_an_error(spark, tmp_path):
    rows = [trip(ride_id=f"{a}{b}", start_station_id=a, end_station_id=b) for a, b in ("AB", "BC", "CA", "AC")]
    with pytest.raises(RuntimeError, match="after 2 steps"):
        network.flow_rank(trips_df(spark, rows), str(tmp_path / "pr"), max_iter=2, steps_per_job=2)

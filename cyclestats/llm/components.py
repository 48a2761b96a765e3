"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestats.storage import run_dir

#: Edges that one task joins at once.
TASK_EDGES = 1 << 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a step's rows to the shared folder and reads them back, which cuts its lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of edges (a, b), ascending, and the place of the least node each is connected to."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while len(a):
        # Hang each end's top on the lesser one, then shorten all ways to the top.
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (least[least] != least).any():
            least = least[least]
        open_edges = least[a] != least[b]
        a, b = a[open_edges], b[open_edges]
    return nodes, least


def _chains(edges: DataFrame) -> DataFrame:
    """As few edges as connect what the edges of each task connect, at most two per node."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            nodes, least = least_reachable(*batch)
            order = np.argsort(least, kind="stable")
            linked = np.flatnonzero(least[order[1:]] == least[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[order[linked + 1]]), pa.array(nodes[order[linked]])], ["a", "b"]
            )

    return edges.mapInArrow(join, "a long, b long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ends of edges, many at once."""
    parts, rows = [], 0
    for batch in batches:
        parts.append((batch["a"].to_numpy(), batch["b"].to_numpy()))
        rows += batch.num_rows
        if rows >= 32 * TASK_EDGES:
            yield tuple(map(np.concatenate, zip(*parts, strict=True)))
            parts, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _labelled(edges: DataFrame) -> DataFrame:
    """Components of edges that one task holds: node, top."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(_gathered(batches))
        if parts:
            nodes, least = least_reachable(*map(np.concatenate, zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least])], ["node", "top"])

    return edges.coalesce(1).mapInArrow(label, "node long, top long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of the edges (a, b) with the smallest node it is connected to: node, component.

    Tasks first replace their edges by chains, so no node keeps many. Then, until one task can hold
    what is left, each node merges into the neighbour with the least hash, which leaves about a
    third of a chain's nodes. Self-loops and repeated edges don't matter; rows with a null are
    ignored.
    """
    edges = stored(_chains(edges.where("a <> b").select("a", "b")), "edges")
    merged = []
    while edges.count() > TASK_EDGES:
        seed = F.lit(len(merged))
        both = edges.union(edges.select("b", "a"))
        nearest = F.min(F.struct(F.xxhash64("b", seed).alias("hash"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", seed).alias("hash"), F.col("a").alias("node"))
        tops = both.groupBy("a").agg(F.least(nearest, own).node.alias("top"))
        tops = stored(tops.select(F.col("a").alias("node"), "top"), "tops")
        merged.append(tops)
        for end in ("a", "b"):
            edges = edges.join(tops.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("top", end)
        edges = stored(_chains(edges.where("a <> b").select("a", "b").distinct()), "edges")
    found = _labelled(edges)
    if not merged:
        return found.withColumnRenamed("top", "component")
    # Carry the smallest node up to where the merging ended, and from there back to every node.
    least = [merged[0].select("node", "top", F.col("node").alias("least"))]
    for tops in [*merged[1:], found]:
        below = least[-1].groupBy("top").agg(F.min("least").alias("least")).withColumnRenamed("top", "node")
        least.append(stored(below.join(tops, "node", "left").withColumn("top", F.coalesce("top", "node")), "least"))
    component = least[-1].groupBy("top").agg(F.min("least").alias("component"))
    for level in reversed(least):
        component = level.join(component, "top").select(F.col("node").alias("top"), "component")
    return component.withColumnRenamed("top", "node")

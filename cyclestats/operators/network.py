"""Station importance in the directed, trip-weighted station network (PageRank)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Edges in a block of stations, on average.
BLOCK_EDGES = 100_000


def trip_graph(clean: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (every start or end station id) with their out-weight, and weighted edges.

    Edges count trips between different stations; trips are reduced to one row per station
    pair before anything else, so the graph's size is bounded by the number of stations,
    not of trips. These rows are written to ``path``, so the trips are read once.
    """
    clean.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    ).write.parquet(path)
    pairs = clean.sparkSession.read.parquet(path)
    edges = pairs.filter(F.col("src") != F.col("dst"))
    out_w = edges.groupBy(F.col("src").alias("station_id")).agg(F.sum("w").alias("out_trips"))
    ids = pairs.select(F.col("src").alias("station_id")).unionByName(
        pairs.select(F.col("dst").alias("station_id"))
    ).distinct()
    nodes = ids.join(out_w, "station_id", "left").select(
        "station_id", F.coalesce(F.col("out_trips"), F.lit(0)).cast("long").alias("out_trips")
    )
    return nodes, edges


def _weights(products: np.ndarray) -> np.ndarray:
    """How to weigh successive changes, given their inner products, so that least is left of them."""
    size = np.sqrt(np.diag(products))
    if not size[-1]:  # the last step changed nothing
        return np.eye(len(size))[-1]
    found = np.linalg.lstsq(products / np.outer(size, size), 1 / size, rcond=1e-14)[0] / size
    return found / found.sum()


def _packed(table: pa.Table) -> pa.Table:
    """The edges between two blocks as one row of arrays."""
    row = table.select(["from_block", "to_block"]).slice(0, 1)
    for c in ("start", "end", "share"):
        row = row.append_column(c, pa.array([table[c].to_numpy().tobytes()]))
    return row


def _sent(state: tuple) -> Iterator[tuple]:
    """What a block's stations pass on in one step, by the block that receives it."""
    block, (vectors, links) = state
    yield block, vectors
    for to, start, end, share in links or ():
        yield to, np.bincount(end, vectors[-1, start] * share)


def flow_rank(clean: DataFrame, work_dir: str, damping: float = 0.85, tol: float = 1e-12,
              max_iter: int = 600, steps_per_job: int = 10, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Weighted PageRank of stations: ``r(v) = (1-d)/N + d (Σ_u r(u) w(u,v)/W(u) + D/N)``,
    where ``D`` is the rank held by stations without outgoing trips; ranks sum to 1.

    Because the teleport and the dangling mass are both spread uniformly, ``r`` is the
    normalised solution of ``x = 1/N + d Pᵀx``, which needs no global sum per step. Stations are
    dealt to blocks of about ``block_edges`` edges, whose vectors and edges are arrays. In a step,
    each block sends every other one the sums for its stations. The steps run on RDDs, as a query
    plan of that many joins takes more of the driver's memory than the graph does.

    One Spark job chains ``steps_per_job`` steps and keeps the vectors of all of them. The next
    job starts from the mix of these vectors that solves the equation best (reduced rank
    extrapolation), which takes a quarter of the steps that plain repetition needs. Only inner
    products, a few dozen numbers, reach the driver.

    The vectors of each job are written under ``work_dir`` (a shared folder), which cuts the
    lineage and survives a lost executor. The iteration ends once one more step would change
    less than ``tol`` of the sum, and fails if that takes over ``max_iter`` steps. The graph has
    at most one edge per station pair, however many trips there are.
    """
    spark = clean.sparkSession
    nodes, edges = trip_graph(clean, f"{work_dir}/pairs")
    blocks = edges.count() // block_edges + 1
    place = F.row_number().over(Window.partitionBy("block").orderBy("station_id")) - 1
    nodes.withColumn("block", F.pmod(F.hash("station_id"), F.lit(blocks)).cast("int")).withColumn(
        "place", place
    ).write.parquet(f"{work_dir}/nodes")
    nodes = spark.read.parquet(f"{work_dir}/nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(0.0).alias("rank"), "out_trips")
    starts = nodes.selectExpr("station_id AS src", "block AS from_block", "place AS start", "out_trips")
    ends = nodes.selectExpr("station_id AS dst", "block AS to_block", "place AS end")
    packed = (
        edges.join(starts, "src")
        .join(ends, "dst")
        .selectExpr("from_block", "to_block", "start", "end", "w / out_trips AS share")
        .groupBy("from_block", "to_block")
        .applyInArrow(_packed, "from_block int, to_block int, start binary, end binary, share binary")
    )

    def link(row) -> tuple:
        start, end = (np.frombuffer(x, np.int32) for x in (row.start, row.end))
        return row.from_block, (row.to_block, start, end, np.frombuffer(row.share))

    def add_up(received: Iterable[np.ndarray]) -> np.ndarray:
        """A block's vectors, with the next one."""
        received = list(received)
        vectors = next(x for x in received if x.ndim == 2)
        new = np.full(vectors.shape[1], 1 / n)
        for sums in received:
            if sums.ndim == 1:
                new[: len(sums)] += damping * sums
        return np.vstack((vectors, new))

    links = packed.rdd.map(link).groupByKey(blocks).mapValues(list).persist(StorageLevel.MEMORY_AND_DISK)
    x = nodes.groupBy("block").count().rdd.map(lambda row: (row[0], np.full((1, row[1]), 1 / n)))
    for done in range(steps_per_job, max_iter + 1, steps_per_job):
        x = x.partitionBy(blocks)
        for _ in range(steps_per_job):
            x = x.leftOuterJoin(links, blocks).flatMap(_sent).groupByKey(blocks).mapValues(add_up)
        path = f"{work_dir}/x/step={done:05d}"
        x.saveAsPickleFile(path)
        vectors = spark.sparkContext.pickleFile(path)
        changes = vectors.values().map(lambda v: np.diff(v, axis=0))
        weights = _weights(changes.map(lambda c: c @ c.T).reduce(np.add))
        x = vectors.mapValues(lambda v, weights=weights: (weights @ v[1:])[None])
        change = changes.map(lambda c, weights=weights: np.abs(weights @ c).sum()).sum()
        total = float(x.values().map(np.sum).sum())
        if change <= tol * total:
            break
    else:
        links.unpersist()
        raise RuntimeError(f"station ranks still change after {max_iter} steps; allow more or a higher tolerance")
    links.unpersist()
    ranks = x.flatMap(lambda part: [(part[0], i, float(v) / total) for i, v in enumerate(part[1][0])])
    return spark.createDataFrame(ranks, "block int, place int, rank double").join(nodes, ["block", "place"]).select(
        "station_id", "rank", "out_trips"
    )

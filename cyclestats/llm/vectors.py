"""Exact nearest vectors by inner product, in three phases with one uniform threshold per query.

The dimensions are cut into slices; each slice scores every vector by its share of the inner
product. First, every chunk of vectors gathers the best of each slice's list, whose exact sums
give a cutoff that at least k vectors reach. A vector can only reach it if some slice alone gives
its even share, so each chunk then collects just those entries, and resolves their sums exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PACKED = "ids array<long>, width int, vectors binary, cutoffs array<long>"
SCORED = "query_id long, vec_id long, score long"
_NONE = np.iinfo(np.int64).min


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has neither null nor non-finite components."""
    bad = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(~bad)


def _pack(vectors: DataFrame, rows: int, scale: int) -> DataFrame:
    """Chunks of up to `rows` vectors as one matrix each, scaled and rounded down to integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                vectors = part[1].to_pylist()
                width = max(map(len, vectors))
                matrix = np.zeros((len(vectors), width))
                for i, vector in enumerate(vectors):
                    matrix[i, : len(vector)] = vector
                matrix = np.floor(scale * matrix).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": [part[0].to_pylist()],
                        "width": [width],
                        "vectors": [matrix.tobytes()],
                        "cutoffs": [part[2].to_pylist()],
                    },
                    schema=schema,
                )

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("ids", longs), ("width", pa.int32()), ("vectors", pa.binary()), ("cutoffs", longs)]
    )
    return vectors.mapInArrow(pack, PACKED)


def _slice_scores(queries: np.ndarray, vectors: np.ndarray, slices: int) -> list[np.ndarray]:
    """Each slice's share of all inner products, exactly."""
    width = min(queries.shape[1], vectors.shape[1])  # what one vector lacks counts as 0
    largest = [float(np.abs(x).max(initial=0)) for x in (queries, vectors)]
    exact = np.float64 if largest[0] * largest[1] * width < 2**53 else np.int64
    return [
        (queries[:, a:b].astype(exact) @ vectors[:, a:b].T.astype(exact)).astype(np.int64)
        for a, b in zip(*(np.linspace(0, width, slices + 1).astype(int)[i:][:slices] for i in (0, 1)), strict=True)
    ]


def _best_of_slices(parts: list[np.ndarray], cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Marks each slice's k highest entries per query."""
    chosen = np.zeros(parts[0].shape, bool)
    for part in parts:
        # One more, as the query itself may be among them.
        best = np.argpartition(-part, min(k, part.shape[1] - 1), axis=1)[:, : k + 1]
        np.put_along_axis(chosen, best, True, axis=1)
    return chosen


def _share_of_cutoff(parts: list[np.ndarray], cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Marks entries that reach the cutoff's even share in some slice, and the cutoff in sum."""
    share = (cutoffs // len(parts))[:, None]
    chosen = np.logical_or.reduce([part >= share for part in parts])
    rows, columns = np.nonzero(chosen)
    chosen[rows, columns] = sum(part[rows, columns] for part in parts) >= cutoffs[rows]
    return chosen


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    slices: int = 2,
    scale: int = 1024,
    chunk_rows: int = 4096,
) -> DataFrame:
    """The k vectors with the highest inner product for every query vector, ties to smaller ids.

    Both tables have vec_id and embedding; components count as floor(scale * x), and scores must
    fit in 64 bits. Vectors that are null, or hold null or non-finite components, take no part; a
    shorter vector counts as if filled up with zeros. A query's own id isn't a candidate, and an
    id that repeats counts once, with its highest score. Returns query_id, rank (from 1), vec_id
    and score; fewer than k if there aren't more. Other columns are ignored.
    """
    queries = usable_vectors(queries)
    # Queries are matched in blocks, and a block takes as many as a chunk.
    blocks = queries.count() // chunk_rows + 1
    chunks = _pack(usable_vectors(vectors).withColumn("cutoff", F.lit(None).cast("long")), chunk_rows, scale)

    def scored(queries: DataFrame, choose) -> DataFrame:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for q_ids, q_width, q, cutoffs, ids, width, v in zip(
                    *(column.to_pylist() for column in batch.columns), strict=True
                ):
                    q_ids, ids = np.array(q_ids), np.array(ids)
                    q = np.frombuffer(q, np.int64).reshape(len(q_ids), q_width)
                    v = np.frombuffer(v, np.int64).reshape(len(ids), width)
                    cutoffs = np.array([_NONE if c is None else c for c in cutoffs])
                    # Some queries at a time bound the memory for scores.
                    for at in range(0, len(q_ids), 256):
                        parts = _slice_scores(q[at : at + 256], v, slices)
                        chosen = choose(parts, cutoffs[at : at + 256], k)
                        chosen &= q_ids[at : at + 256, None] != ids
                        rows, columns = np.nonzero(chosen)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(q_ids[at + rows]),
                                pa.array(ids[columns]),
                                pa.array(sum(part[rows, columns] for part in parts), pa.int64()),
                            ],
                            ["query_id", "vec_id", "score"],
                        )

        packed = _pack(queries.repartition(blocks), chunk_rows, scale)
        pairs = packed.select(*(F.col(c).alias(f"query_{c}") for c in packed.columns)).select(
            "query_ids", "query_width", "query_vectors", "query_cutoffs"
        )
        return (
            pairs.crossJoin(chunks.drop("cutoffs"))
            .mapInArrow(score, SCORED)
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(best_first)
    gathered = scored(queries.withColumn("cutoff", F.lit(None).cast("long")), _best_of_slices)
    cutoffs = gathered.withColumn("rank", rank).where(F.col("rank") == k)
    queries = queries.join(
        cutoffs.select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")),
        "vec_id",
        "left",
    )
    return (
        scored(queries, _share_of_cutoff)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

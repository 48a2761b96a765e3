"""Near-duplicate documents by a chosen-path similarity join of their word shingles.

Documents go down random trees. At every node, the tree chooses one or two of the minwise tokens
and each document takes the branches of its own tokens, so similar documents tend to stay
together: 1 / similarity branches on average keep a pair at the threshold together at any depth.
Independent trees repeat this until hardly a pair is missed. All documents that share a node are
compared by their tokens, and those that agree often enough form clusters. Large nodes of unlike
documents go deeper, until they are small. Within a cluster all are compared by their full sets
of shingles, but for pairs that are linked already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.llm.components import connected_components, stored
from cyclestats.llm.words import mix, shingles_of, words_of

TOKENS = 64
TREES = 14
#: Levels that a document goes down before a node is looked at, and each time it is too large.
LEVELS = 3
#: Documents of a node that are compared in one task at most.
LARGE_NODE = 1000
#: Times that documents go down; what is large even then is compared in blocks.
DESCENTS = 8
#: Documents that are compared in one task at most, and the shingles they may have on average.
LARGE_CLUSTER = 2000
MEAN_SHINGLES = 1000
_PIVOTS = 64
#: Tasks that share the copies of one text when they are named after the first of them.
COPY_PARTS = 16
#: Four standard deviations below the threshold, a share of TOKENS that pairs rarely fall under.
_SLACK = 0.2

_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(7919)) | np.uint64(1)


def _batches_of_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, batch.num_rows, 512):
        part = batch.slice(at, 512)
        yield from zip(
            range(at, at + 512), shingles_of(words_of(part["text"]), words), strict=False
        )


def _minwise_tokens(shingles: np.ndarray) -> bytes:
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = shingles[at : at + 4096, None] * _FACTORS
        np.minimum(least, hashed.min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype("<u2").tobytes()


def sketch_documents(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id, n_shingles, a digest of the set of shingles and its minwise tokens."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, tokens = [], [], []
            for _, shingles in _batches_of_sets(batch, words):
                some = len(shingles) > 0
                sizes.append(len(shingles))
                digests.append(blake2b(shingles, digest_size=16).digest() if some else None)
                tokens.append(_minwise_tokens(shingles) if some else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(tokens, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, tokens binary"
    )


def _go_down(docs: DataFrame, threshold: float) -> DataFrame:
    """Takes documents LEVELS down from their nodes: from (doc_id, tokens, node) to (doc_id, node).

    Without a node, they start at the roots of all trees.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = mix(np.arange(1, TREES + 1, dtype=np.uint64))
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), "<u2")
            tokens = tokens.reshape(-1, TOKENS).astype(np.uint64)
            doc = np.arange(batch.num_rows)
            if "node" in batch.schema.names:
                node = batch["node"].to_numpy(zero_copy_only=False).view(np.uint64)
            else:
                doc, node = np.repeat(doc, TREES), np.tile(roots, len(doc))
            for _ in range(LEVELS):
                # The node alone decides how many branches there are, and on which tokens.
                second = mix(node + np.uint64(1)) < np.uint64((1 / threshold - 1) * 2**64)
                doc = np.concatenate((doc, doc[second]))
                chosen = mix(np.concatenate((node, ~node[second])))
                token = tokens[doc, (chosen % np.uint64(TOKENS)).astype(np.int64)]
                node = mix(chosen ^ (token + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(node.view(np.int64))],
                ["doc_id", "node"],
            )

    return docs.mapInArrow(walk, "doc_id long, node long")


def _linked_tokens(tokens: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect all rows of which at least a share of `least` agrees."""
    left, waiting, links = np.arange(len(tokens)), [], []
    while len(left):
        if not waiting:
            waiting.append(int(left[0]))
            left = left[1:]
            continue
        row = waiting.pop()
        near = np.count_nonzero(tokens[left] == tokens[row], axis=1) >= least * TOKENS
        if near.any():
            found = left[near].tolist()
            links += [(row, other) for other in found]
            waiting += found
            left = left[~near]
    return links


def _compare_tokens(groups: DataFrame, tokens: DataFrame, least: float) -> DataFrame:
    """Links (a, b) within each group (doc_id, group) between documents whose tokens agree."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids = np.empty((2, 0), np.int64)
        rows = np.empty((0, TOKENS), "<u2")
        for batch in chain(batches, [None]):
            if batch is not None:
                new = np.frombuffer(b"".join(batch["tokens"].to_pylist()), "<u2")
                group = np.concatenate((group, batch["group"].to_numpy()))
                ids = np.concatenate((ids, batch["doc_id"].to_numpy()))
                rows = np.concatenate((rows, new.reshape(-1, TOKENS)))
            ends = np.flatnonzero(group[1:] != group[:-1]) + 1
            if batch is None:  # until then, the last group may go on in the next batch
                ends = np.append(ends, len(group))
            a, b, start = [], [], 0
            for end in ends.tolist():
                if end - start > 1:
                    for x, y in _linked_tokens(rows[start:end], least):
                        a.append(start + x)
                        b.append(start + y)
                start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[np.array(x, np.int64)]) for x in (a, b)], ["a", "b"]
            )
            group, ids, rows = group[start:], ids[start:], rows[start:]

    # Groups grow with the documents, so they are joined the same way at every size.
    return (
        tokens.join(groups.hint("merge"), "doc_id")
        .select("group", "doc_id", "tokens")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare, "a long, b long")
    )


def _similar_in_nodes(docs: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all documents that share a node and look alike."""
    tokens = docs.select("doc_id", "tokens")

    def compare(groups: DataFrame) -> DataFrame:
        return _compare_tokens(groups, tokens, threshold - _SLACK)

    def members(nodes: DataFrame) -> DataFrame:
        return nodes.select("doc_id", F.col("node").alias("component"), F.lit(1.0).alias("weight"))

    nodes = stored(_go_down(tokens, threshold), "nodes")
    links, large = _linked_in_groups(members(nodes), compare, LARGE_NODE, True)
    for descent in range(2, DESCENTS + 1):
        if large is None:
            break
        # More branches than a pair at the threshold needs, so that depth doesn't part it.
        down = large.withColumnRenamed("component", "node").join(tokens, "doc_id")
        nodes = stored(_go_down(down, threshold - _SLACK / 2), "nodes")
        found, large = _linked_in_groups(members(nodes), compare, LARGE_NODE, descent < DESCENTS)
        links = links.union(found)
    return links


def linked_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents whose shared shingles are `percent` of both sets' union.

    Every document is compared with all that no link has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    left = np.arange(len(sets))
    left_codes, left_sizes = codes, sizes
    waiting: list[int] = []
    links = []
    while len(left) > 0:
        if not waiting:
            waiting.append(int(left[0]))
            left_codes, left, left_sizes = left_codes[left_sizes[0] :], left[1:], left_sizes[1:]
            continue
        doc = waiting.pop()
        mine = codes[bounds[doc] : bounds[doc + 1]]
        marked[mine] = True
        both = np.add.reduceat(marked[left_codes], np.cumsum(left_sizes) - left_sizes, dtype=np.int64)
        marked[mine] = False
        near = 100 * both >= percent * (left_sizes + len(mine) - both)
        if near.any():
            found = left[near].tolist()
            links += [(ids[doc], ids[other]) for other in found]
            waiting += found
            left_codes = left_codes[np.repeat(~near, left_sizes)]
            left, left_sizes = left[~near], left_sizes[~near]
    return links


def _compare(groups: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within each group (doc_id, group)."""

    def compare(group: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        for batch in group.select(["doc_id", "text"]).to_batches():
            ids = batch["doc_id"].to_pylist()
            sets |= {ids[i]: shingles for i, shingles in _batches_of_sets(batch, words)}
        links = linked_sets(list(sets), list(sets.values()), percent)
        return pa.table(
            {"a": [a for a, _ in links], "b": [b for _, b in links]},
            pa.schema([("a", pa.int64()), ("b", pa.int64())]),
        )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Groups grow with the documents, so they are joined the same way at every size.
    return (
        texts.join(groups.hint("merge"), "doc_id")
        .select("doc_id", "text", "group")
        .groupBy("group")
        .applyInArrow(compare, "a long, b long")
    )


def _linked_in_groups(
    members: DataFrame, compare: Callable[[DataFrame], DataFrame], size: int, leave: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Links within groups (doc_id, component, weight); those over `size` are compared in blocks.

    A document counts as `weight` documents towards the size.

    All blocks of a group hold the same few pivots, which connect them. Documents that are not
    linked to the group's main part then are compared with every block. With `leave`, groups with
    more than `size` such documents are returned instead, as (doc_id, component).
    """
    sizes = stored(members.groupBy("component").agg(F.count("*").alias("n"), F.sum("weight").alias("room")).where("n > 1"), "sizes")
    blocks = F.ceil(F.col("room") / size)
    members = stored(
        members.join(sizes, "component").select(
            "doc_id", "component", "weight", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).alias("block")
        ),
        "members",
    )
    # Two groups with one hash would only be compared with each other too.
    group = F.xxhash64("component", "block").alias("group")
    large = members.where("blocks > 1")
    by_hash = Window.partitionBy("component").orderBy(F.xxhash64("doc_id", F.lit("pivot")), "doc_id")
    pivots = (
        large.withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= _PIVOTS)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    groups = members.select("doc_id", group).union(pivots.select("doc_id", group))
    links = stored(compare(groups.distinct()), "links")
    if large.isEmpty():
        return links, None
    parts = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    parts = stored(
        large.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")), "parts"
    )
    main = parts.groupBy("component", "part").count().groupBy("component").agg(
        F.max_by("part", F.struct("count", "part")).alias("main")
    )
    outside = parts.join(main, "component").where("part <> main")
    # Each task takes a block of those outside and a block of the group.
    chunks = outside.groupBy("component").agg(F.ceil(F.sum("weight") / size).alias("chunks"))
    left = None
    if leave:
        chunks = stored(chunks, "chunks")
        many = chunks.where("chunks > 1")
        if not many.isEmpty():
            left = large.join(many, "component").select("doc_id", "component")
        chunks = chunks.where("chunks = 1")
    outside = outside.join(chunks, "component").withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.col("chunks"))
    )
    pair = F.xxhash64("component", "block", "chunk").alias("group")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    groups = (
        outside.withColumn("block", every_block)
        .select("doc_id", pair)
        .union(large.join(chunks, "component").withColumn("chunk", every_chunk).select("doc_id", pair))
    )
    # Stored, so that no task also holds the Python process of what reads the links.
    return links.union(stored(compare(groups.distinct()), "links")), left


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by sharing at least `percent` of their distinct shingles.

    Words end at white space and have A-Z as a-z; a document with fewer than `words` has one
    shingle. Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and
    kept (whether that is the document itself) for every row. Null and empty texts have no
    shingles and no links; repeated rows get the same answer; a null doc_id has a null component
    and isn't kept; an empty table gives no rows; columns other than doc_id and text are ignored.
    """
    sketches = stored(sketch_documents(docs, words), "sketches")
    copies = (
        sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))))
    )
    # Equal sets are one document from here on.
    parted = sketches.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int"))
    named = stored(
        parted.join(copies, ["digest", "part"], "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("first", "doc_id").alias("first"),
            F.when(F.col("doc_id") == F.coalesce("first", "doc_id"), F.col("tokens")).alias("tokens"),
        ),
        "distinct_sets",
    )
    distinct = named.where("tokens IS NOT NULL")
    clusters = connected_components(_similar_in_nodes(distinct, percent / 100))
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / MEAN_SHINGLES).alias("weight")
    links, _ = _linked_in_groups(
        clusters.withColumnRenamed("node", "doc_id").join(distinct, "doc_id").select("doc_id", "component", weight),
        lambda groups: _compare(groups, docs, words, percent),
        LARGE_CLUSTER,
    )
    components = connected_components(links).select(
        F.col("node").alias("first"), F.col("component").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first"))
    return named.join(components, "first", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )

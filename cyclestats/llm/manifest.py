"""A Merkle manifest of a table: one digest for all rows, and a short proof for each of them.

Every group of rows has a tree of digests; the trees' roots, in order of their groups, have one
more tree on top. A node's children are spread into columns by conditional aggregates, one column
per slot. All columns together hash to the node; all but one are the siblings that prove its child.
Each aggregation takes several levels at once, so few shuffles reach the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.llm.components import stored

#: Children that one aggregation spreads into columns at most; it covers the levels they span.
COLUMNS = 16

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 over the columns in turn, each with its UTF-8 length, or `-` if it is null."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds `position`, from 0 in each group by `order`, and `members`, the group's row count.

    Rows are sorted over all tasks, so a group of any size is shared out among them.
    """
    # An id holds the row's place in its task in the lower 33 bits and the task above them.
    ordered = stored(
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered",
    ).withColumn("task", F.shiftright("place", 33))
    counts = ordered.groupBy(group, "task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    of_group = Window.partitionBy(group)  # a row per task
    offsets = counts.select(
        F.col(group).alias("same_group"),
        F.col("task").alias("same_task"),
        (F.sum("n").over(of_group.orderBy("task")) - F.col("n") - F.col("first")).alias("offset"),
        F.sum("n").over(of_group).alias("members"),
    )
    same = (F.col("task") == F.col("same_task")) & F.col(group).eqNullSafe(F.col("same_group"))
    return (
        ordered.join(stored(offsets, "offsets"), same)
        .withColumn("position", F.col("place") + F.col("offset"))
        .drop("same_group", "same_task", "task", "place", "offset")
    )


def _levels(fanout: int) -> int:
    """Levels of a tree that one aggregation covers."""
    levels = 1
    while fanout ** (levels + 1) <= COLUMNS:
        levels += 1
    return levels


def _names(level: int, fanout: int) -> list[str]:
    return [f"node{level}_{i}" for i in range(fanout ** (_levels(fanout) - level))]


def _members(level: int, fanout: int) -> str:
    """Nodes that a block's group has `level` levels above the block's leaves."""
    return f"ceil(members / {fanout**level})"


def _joined(nodes: list[str]) -> str:
    return f"concat_ws({', '.join(["''", *nodes])})"


def _hash_up(nodes: DataFrame, group: str, fanout: int, carried: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each group (group, digest), and the blocks of nodes on the way, leaves first.

    Nodes have the columns group, position, members, digest and those carried along. A block has
    its leaves in child0, child1, ..., and its nodes k levels up in nodek_0, nodek_1, ...
    """
    slots, blocks = fanout ** _levels(fanout), []
    while not blocks or not nodes.where("members > 1").isEmpty():
        child = f"struct({', '.join(['digest', *([] if blocks else carried)])})"
        spread = [F.expr(f"max(CASE WHEN position % {slots} = {i} THEN {child} END) AS child{i}") for i in range(slots)]
        block = stored(
            nodes.groupBy(group, F.expr(f"position div {slots}").alias("block"), "members").agg(*spread), "children"
        )
        below = _names(0, fanout)
        block = block.selectExpr("*", *(f"child{i}.digest AS {name}" for i, name in enumerate(below)))
        for level in range(1, _levels(fanout) + 1):
            parents = []
            for i, name in enumerate(_names(level, fanout)):
                children = below[i * fanout : (i + 1) * fanout]
                # A group's root has no parent.
                parents.append(
                    f"CASE WHEN {_members(level - 1, fanout)} > 1 AND {children[0]} IS NOT NULL "
                    f"THEN sha2({_joined(children)}, 256) ELSE {children[0]} END AS {name}"
                )
            block = block.selectExpr("*", *parents)
            below = _names(level, fanout)
        blocks.append(block)
        members = _members(_levels(fanout), fanout)
        nodes = block.selectExpr(f"`{group}`", "block AS position", f"{members} AS members", f"{below[0]} AS digest")
    return nodes.select(group, "digest"), blocks


def _path_in_block(slot: int, fanout: int) -> str:
    """The siblings of a block's leaf and of the nodes above it, one step per level."""
    steps = []
    for level in range(_levels(fanout)):
        at = slot // fanout**level
        first = at - at % fanout
        nodes = _names(level, fanout)
        before, after = _joined(nodes[first:at]), _joined(nodes[at + 1 : first + fanout])
        steps.append(
            f"CASE WHEN {_members(level, fanout)} > 1 THEN struct({before} AS before, {after} AS after) END"
        )
    return f"array_compact(array({', '.join(steps)}))"


def _prove_down(blocks: list[DataFrame], roots: DataFrame, group: str, fanout: int, carried: list[str]) -> DataFrame:
    """The leaves of all blocks (group, those carried along, and the columns of `roots`).

    `roots` has a row per group, with the `path` above its root; each leaf gets its whole path.
    """
    slots = fanout ** _levels(fanout)
    leaves = ", ".join(
        f"struct({i} AS slot, child{i} AS child, {_path_in_block(i, fanout)} AS path)" for i in range(slots)
    )
    above = roots.withColumn("position", F.lit(0).cast("long"))
    known = [name for name in roots.columns if name not in (group, "path")]
    for block in reversed(blocks):
        above = above.withColumnsRenamed({group: "same_group", "path": "above"})
        same = (F.col("block") == F.col("position")) & F.col(group).eqNullSafe(F.col("same_group"))
        above = (
            block.join(above, same)
            .selectExpr(f"`{group}`", "block", *known, "above", f"explode(array({leaves})) AS leaf")
            .where("leaf.child IS NOT NULL")
            .selectExpr(
                f"`{group}`",
                f"block * {slots} + leaf.slot AS position",
                *(f"leaf.child.{name} AS {name}" for name in carried if block is blocks[0]),
                *known,
                "concat(leaf.path, above) AS path",
            )
        )
    return above.drop("position")


def build_manifest(rows: DataFrame, key: str, group: str, leaf: Column, fanout: int = 2) -> DataFrame:
    """Every row with its leaf, subroot, root and path, the proof that it belongs to the root.

    `leaf` is a row's digest. In each group, leaves ascend by `key`; every `fanout` in turn hash to
    one node, level by level, until the group's subroot remains. Subroots, ordered by group, hash to
    the root likewise. `path` has a step per level up to the root, with the joined siblings before
    and after the row's own node; `folded` recomputes the root from them. The row comes back as the
    struct `row`, whatever its columns are called. A null group or key comes first; rows with one
    key are ordered by their leaves; an empty table gives no rows.
    """
    leaves = rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"), F.struct("*").alias("row")
    )
    leaves = _numbered(leaves, "group", ["key", "digest"]).withColumn("leaf", F.col("digest"))
    subroots, blocks = _hash_up(leaves, "group", fanout, ["leaf", "row"])
    tops = subroots.select(F.lit(0).alias("all"), F.col("group").alias("key"), "digest")
    tops = _numbered(tops, "all", ["key"]).withColumn("subroot", F.col("digest"))
    root, top_blocks = _hash_up(tops, "all", fanout, ["key", "subroot"])
    root = root.select("all", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    tops = _prove_down(top_blocks, root, "all", fanout, ["key", "subroot"])
    tops = stored(tops.select(F.col("key").alias("group"), "subroot", "root", "path"), "subroots")
    return _prove_down(blocks, tops, "group", fanout, ["leaf", "row"]).select("row", "leaf", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings on a path, from the leaf's up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)

"""A Merkle manifest of a table, and proofs for all of its rows at once.

Rows are leaves of one tree per group (a language, say); the groups' roots, in order, are the leaves
of the tree above, whose root stands for the whole table. A changed row changes that root.

Leaves are sorted into ranges, numbered within their tree, and dealt to *leaf partitions* in
aligned blocks. Each partition hashes its blocks up to one node, and the few nodes above are hashed
the same way. For the proofs, every partition works out which node coordinates its rows need that
its own blocks do not give - the smallest union, an octopus multiproof - fetches these nodes once
for all rows, derives the shared nodes above its blocks, and writes each row's own proof from them.
Texts are read once, where their leaf is hashed; only digests move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.operators.joins import materialize

#: Levels of a block: 4096 leaves that one task hashes up to a single node.
LEVELS = 12

#: Blocks in a leaf partition, about.
BLOCKS = 4

#: The tree above all groups. A group's tree is named by its encoded value, which is never empty.
TOP = ""

#: A node: tree, level from the leaves, place in the level.
Coordinate = tuple[str, int, int]


def encoded(value: Column) -> Column:
    """``-`` for NULL, else the number of UTF-8 bytes, a colon and the value as text: lists of
    encoded values can be read in one way only."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The leaf of a row: SHA-256, in lowercase hex, of its encoded columns."""
    return F.sha2(F.concat(*map(encoded, columns)), 256)


def join_digests(digests: Sequence[str]) -> str:
    """SHA-256 of digests as hex text, one after another."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def width(size: int, level: int) -> int:
    """Nodes that a tree of ``size`` leaves has at ``level``."""
    return -(-size >> level)


def height(size: int) -> int:
    """The level of the tree's only node."""
    return (size - 1).bit_length()


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` and its ``size``.

    Rows are sorted in ranges over many tasks and written once; a range knows its rows' places when
    the rows of each tree in the ranges before it are counted. Even equal rows can be in different
    ranges.
    """
    keys = ["tree", *order, "salt"]
    ranged = leaves.withColumn("salt", F.rand(1)).repartitionByRange(*keys)
    rows = materialize(
        ranged.sortWithinPartitions(*keys).drop("salt").withColumn("at", F.monotonically_increasing_id())
    )
    rows = rows.withColumn("part", F.shiftright("at", 33))  # the lower bits count the range's rows
    tree = Window.partitionBy("tree")
    counts = rows.groupBy("tree", "part").agg(
        F.count("*").alias("rows"), F.min("at").alias("first")
    ).withColumns({"size": F.sum("rows").over(tree), "through": F.sum("rows").over(tree.orderBy("part"))})
    starts = counts.select(
        "tree", "part", "size", (F.col("through") - F.col("rows") - F.col("first")).alias("shift")
    )
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift"
    )


def _hash_up(digests: list[str], levels: int) -> list[list[str]]:
    """Neighbouring nodes that begin at an even place, and ``levels`` levels above them."""
    out = [digests]
    for _ in range(levels):
        below = out[-1]
        out.append([join_digests(below[n : n + 2]) for n in range(0, len(below), 2)])
    return out


def _blocks(table: pa.Table, levels: int) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Rows by aligned block: tree, its size, the block, and its rows in order."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["tree"], r["place"]))
    for (tree, block), some in groupby(rows, key=lambda r: (r["tree"], r["place"] >> levels)):
        found = list(some)
        yield tree, found[0]["size"], block, found


def _task(block: Column, rows: int, levels: int, spark: SparkSession) -> Column:
    """The task of a block of a tree: its leaf partition. Blocks are dealt out by hash."""
    tasks = max(spark.sparkContext.defaultParallelism, rows // (BLOCKS << levels))
    return F.pmod(F.xxhash64("tree", block), F.lit(tasks)).cast("int")


def _nodes(leaves: DataFrame, least: int, rows: int, levels: int) -> DataFrame:
    """The nodes of every tree from level ``least`` up, and every ``root``. Needs ``tree``,
    ``size``, ``place`` and ``digest``; each pass hashes up so many ``levels``."""
    spark = leaves.sparkSession
    types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_())
    names = ["tree", "size", "level", "place", "digest", "root"]

    def hash_blocks(base: int) -> Callable[[pa.Table], pa.Table]:
        def run(table: pa.Table) -> pa.Table:
            out = []
            for tree, size, block, members in _blocks(table, levels):
                top = height(size)
                hashed = _hash_up([r["digest"] for r in members], min(levels, top - base))
                for up, digests in enumerate(hashed):
                    level, first = base + up, block << (levels - up)
                    if (level >= least or level == top) and (up or not base):
                        out += [(tree, size, level, first + n, d, level == top)
                                for n, d in enumerate(digests)]
            columns = zip(*out) if out else [()] * len(names)
            return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        return run

    found, base = [], 0
    nodes = leaves.select("tree", "size", "place", "digest")
    while not found or rows:
        found.append(materialize(
            nodes.groupBy(_task(F.shiftright("place", levels), rows, levels, spark).alias("task")).applyInArrow(
                hash_blocks(base),
                "tree string, size bigint, level int, place bigint, digest string, root boolean",
            )
        ))
        base += levels
        nodes = found[-1].where((F.col("level") == base) & ~F.col("root"))
        rows = nodes.count()
    return reduce(DataFrame.unionByName, found)


def missing_nodes(size: int, level: int, known: set[int]) -> list[tuple[int, int]]:
    """The fewest nodes of a tree, as level and place, that together with the ``known`` places of
    one level give all nodes above these."""
    out = []
    while width(size, level) > 1:
        out += [(level, n ^ 1) for n in sorted(known)
                if n ^ 1 not in known and n ^ 1 < width(size, level)]
        known = {n >> 1 for n in known}
        level += 1
    return out


def _climb(nodes: dict[Coordinate, str], tree: str, size: int, level: int, known: set[int]) -> None:
    """Derive each node above the ``known`` places once, up to the root."""
    while width(size, level) > 1:
        known = {n >> 1 for n in known}
        for n in known:
            below = [(tree, level, 2 * n), (tree, level, 2 * n + 1)]
            nodes[tree, level + 1, n] = join_digests([nodes[c] for c in below if c in nodes])
        level += 1


def _siblings(
    nodes: dict[Coordinate, str], tree: str, size: int, place: int
) -> Iterator[tuple[bool, str | None]]:
    """On the way up from a leaf, for every level: whether the sibling is on the left, and its
    digest, None where there is none."""
    for level in range(height(size)):
        yield bool(place & 1), nodes.get((tree, level, place ^ 1))
        place >>= 1


def fold(leaf: str, siblings: Sequence[tuple[bool, str | None]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, other in siblings:
        leaf = join_digests([leaf] if other is None else [other, leaf] if left else [leaf, other])
    return leaf


def prove_rows(
    rows: DataFrame, columns: Sequence[str], group: str, order: str, *,
    claimed: Column | None = None, levels: int = LEVELS,
) -> DataFrame:
    """Build the manifest of ``rows`` and prove every row: ``id`` (the column ``order``), ``leaf``,
    ``subroot`` (of the row's group), ``root``, ``siblings`` (the proof, bottom up) and
    ``folded_root``, to which leaf and proof lead.

    A leaf covers ``columns``. The leaves of each value of the column ``group`` ascend by the
    integer ``order``, NULL first; the groups' roots ascend by value as UTF-8 bytes, NULL first. Two
    neighbouring nodes give the one above them; a last one without a neighbour is hashed alone.
    Where ``claimed``, a leaf digest, is not NULL, the proof is folded from it in place of the
    row's own leaf. Rows with an equal ``order`` ascend by leaf; equal rows are interchangeable. An
    empty table gives no rows. Columns that are not named are ignored. Tasks hash blocks of
    2^``levels`` leaves.
    """
    spark = rows.sparkSession
    leaves = _placed(
        rows.select(
            encoded(F.col(group)).alias("tree"),
            F.col(order).cast("bigint").alias("id"),
            leaf_digest([F.col(c) for c in columns]).alias("digest"),
            (F.lit(None) if claimed is None else claimed).cast("string").alias("claimed"),
        ),
        ["id", "digest"],
    )
    count = leaves.count()
    nodes = _nodes(leaves, levels, count, levels)
    # The groups' roots are the leaves of the tree above, in the order of the groups' values.
    value = F.when(F.col("of") != "-", F.expr("substring(of, instr(of, ':') + 1)"))
    roots = nodes.where("root").select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("of"), "digest", F.col("size").alias("leaves")
    )
    top = _placed(roots.withColumn("value", value), ["value"])
    groups = top.count()
    top_nodes = _nodes(top, 0, groups, levels)

    block = F.shiftright("place", levels)
    above = top.select(F.col("of").alias("tree"), F.col("place").alias("group"))
    dealt = leaves.join(above, "tree").withColumn("task", _task(block, count, levels, spark))

    def want(table: pa.Table) -> pa.Table:
        known: dict[tuple[str, int], set[int]] = {}
        for row in table.to_pylist():
            known.setdefault((row["tree"], row["size"]), set()).add(row["block"])
            known.setdefault((TOP, groups), set()).add(row["group"])
        found = [
            (table["task"][0].as_py(), tree, *node) for (tree, size), places in known.items()
            for node in missing_nodes(size, min(levels, height(size)) if tree else 0, places)
        ]
        types = (pa.int32(), pa.string(), pa.int32(), pa.int64())
        columns = zip(*found) if found else [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)],
                        names=["task", "tree", "level", "place"])

    blocks = top.select(
        F.col("of").alias("tree"), F.col("leaves").alias("size"), F.col("place").alias("group"),
        F.explode(F.sequence(F.lit(0), F.shiftright(F.col("leaves") - 1, levels))).alias("block"),
    ).withColumn("task", _task(F.col("block"), count, levels, spark))
    needed = blocks.groupBy("task").applyInArrow(want, "task int, tree string, level int, place bigint")
    fetched = needed.join(
        nodes.unionByName(top_nodes).select("tree", "level", "place", "digest"), ["tree", "level", "place"]
    )

    def prove(mine: pa.Table, others: pa.Table) -> pa.Table:
        known = {(r["tree"], r["level"], r["place"]): r["digest"] for r in others.to_pylist()}
        places: dict[tuple[str, int, int], set[int]] = {}
        members = []
        for tree, size, block, run in _blocks(mine, levels):
            for up, digests in enumerate(_hash_up([r["digest"] for r in run], min(levels, height(size)))):
                first = block << (levels - up)
                known.update(((tree, up, first + n), d) for n, d in enumerate(digests))
            places.setdefault((tree, size, run[0]["group"]), set()).add(block)
            members += run
        for (tree, size, group), blocks in places.items():
            _climb(known, tree, size, min(levels, height(size)), blocks)
            known[TOP, 0, group] = known[tree, height(size), 0]
        _climb(known, TOP, groups, 0, {group for *_, group in places})
        proofs = [
            [*_siblings(known, r["tree"], r["size"], r["place"]), *_siblings(known, TOP, groups, r["group"])]
            for r in members
        ]
        root = known[TOP, height(groups), 0]
        return pa.table({
            "id": pa.array([r["id"] for r in members], pa.int64()),
            "leaf": [r["digest"] for r in members],
            "subroot": [known[TOP, 0, r["group"]] for r in members],
            "root": [root] * len(members),
            "siblings": pa.array([[d for _, d in p if d is not None] for p in proofs], pa.list_(pa.string())),
            "folded_root": [fold(r["claimed"] or r["digest"], p) for r, p in zip(members, proofs)],
        })

    return dealt.groupBy("task").cogroup(fetched.groupBy("task")).applyInArrow(
        prove, "id bigint, leaf string, subroot string, root string, siblings array<string>, "
        "folded_root string",
    )

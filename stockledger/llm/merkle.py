"""A Merkle tree over the rows of a data set, with a proof for every row.

Rows are leaves.  Each group of rows (a source, say) has a tree of its own,
and the roots of these trees are the leaves of one more tree.  Its root stands
for the whole data set.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.session import checkpoint_dir

# Nodes that share a parent.
WIDTH = 16
# Levels that one builder adds to its aligned stretch of nodes.
LEVELS = 2
STRETCH = WIDTH**LEVELS
DIGEST = 64
STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values that are written so that no two rows read the same.

    A value is its UTF-8 length, a colon and its text; null is a hyphen.
    """
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """Root that a leaf leads to when it is hashed with the siblings of each step."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def append_log(leaves: list[str], height: int) -> list[str]:
    """Nodes of a tree in the order in which they are completed.

    A node follows its last child at once.  At the end of the leaves every
    open node is closed, even with a single child.
    """
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        for children in waiting:
            children.append(node)
            if len(children) < WIDTH and count < len(leaves):
                break
            node = sha256("".join(children).encode()).hexdigest()
            log.append(node)
            children.clear()
    return log


def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Place in the log of a level's node: the number of nodes that are complete before it.

    Up to its own level those are all nodes above the leaves that it ends
    with; on higher levels, the ones that end where it begins.
    """
    end = min((index + 1) * WIDTH**level, leaves)
    within = sum(-(-end // WIDTH**k) for k in range(level + 1))
    return within - 1 + sum(index // WIDTH ** (k - level) for k in range(level + 1, height + 1))


def sibling_steps(log: str, leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf, the digests beside it and beside each of its ancestors."""
    steps: list[list[tuple[str, str]]] = [[] for _ in range(leaves)]
    for level in range(height):
        nodes, below = -(-leaves // WIDTH**level), WIDTH**level
        for first in range(0, nodes, WIDTH):
            places = [DIGEST * log_position(level, i, leaves, height) for i in range(first, min(first + WIDTH, nodes))]
            family = "".join(log[p : p + DIGEST] for p in places)
            for k in range(len(places)):
                step = (family[: DIGEST * k], family[DIGEST * (k + 1) :])
                for leaf in range((first + k) * below, min((first + k + 1) * below, leaves)):
                    steps[leaf].append(step)
    return steps


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, a row's place in its ``tree`` from 0, and ``leaves``, the tree's rows.

    Rows are sorted in parallel, and a large tree spans many partitions.
    """
    spread = rows.withColumn("tie", F.monotonically_increasing_id())
    placed = spread.orderBy("tree", *order, "tie").drop("tie").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        placed.groupBy("tree", "part")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    )
    index = (F.col("place") + F.col("shift")).alias("index")
    return placed.join(starts, ["tree", "part"]).select(*rows.columns, index, "leaves")


def write_stretches(nodes: DataFrame) -> DataFrame:
    """Log of the nodes above every aligned stretch, one row for each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for digests, height in zip(batch.column("digests"), batch.column("height").to_pylist(), strict=True):
                logs.append("".join(append_log(digests.as_py(), height)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(logs, pa.string())], [*batch.schema.names[:-1], "log"]
            )

    needed = F.when(F.col("leaves") <= 1, 0).when(F.col("leaves") <= WIDTH, 1).otherwise(LEVELS)
    stretches = (
        nodes.groupBy("tree", F.floor(F.col("index") / STRETCH).alias("stretch"), "leaves")
        .agg(F.sort_array(F.collect_list(F.struct("index", "digest", "held"))).alias("nodes"))
        .select("tree", "stretch", "leaves", needed.alias("height"), F.col("nodes.held").alias("held"), F.col("nodes.digest").alias("digests"))
    )
    schema = T.StructType([*stretches.schema.fields[:-1], T.StructField("log", T.StringType())])
    return stretches.mapInArrow(build, schema)


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Logs from the leaves up, and the one node that is left of every tree."""
    logs = []
    while not logs or not nodes.where("leaves > 1").isEmpty():
        logs.append(write_stretches(nodes).checkpoint())
        nodes = logs[-1].select(
            "tree",
            F.col("stretch").alias("index"),
            F.ceil(F.col("leaves") / STRETCH).alias("leaves"),
            F.right("log", F.lit(DIGEST)).alias("digest"),
            F.struct("tree", "stretch").alias("held"),
        )
    return logs, nodes


def descend(log: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of a log's leaves, from the proofs of its roots."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights, higher = batch.column("height").to_pylist(), batch.column("steps").to_pylist()
            for k, log in enumerate(batch.column("log").to_pylist()):
                held = batch.column("held")[k].values
                upper = [(s["before"], s["after"]) for s in higher[k]]
                steps = [own + upper for own in sibling_steps(log, len(held), heights[k])]
                places = [DIGEST * log_position(0, i, len(held), heights[k]) for i in range(len(held))]
                flat = [step for own in steps for step in own]
                pairs = pa.StructArray.from_arrays([pa.array([s[side] for s in flat], pa.string()) for side in (0, 1)], ["before", "after"])
                ends = pa.array([n * len(steps[0]) for n in range(len(held) + 1)], pa.int32())
                same = [pa.repeat(batch.column(c)[k], len(held)) for c in ("subroot", "root")]
                yield pa.RecordBatch.from_arrays(
                    [held, pa.array([log[p : p + DIGEST] for p in places]), pa.ListArray.from_arrays(ends, pairs), *same],
                    ["held", "digest", "steps", "subroot", "root"],
                )

    held = log.schema["held"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField("held", held),
            T.StructField("digest", T.StringType()),
            T.StructField("steps", STEPS),
            *(T.StructField(c, T.StringType()) for c in ("subroot", "root")),
        ]
    )
    return log.join(above, ["tree", "stretch"]).select("height", "held", "log", "steps", "subroot", "root").mapInArrow(extract, schema)


def prove_rows(
    rows: DataFrame, leaf: Column, tree_col: str = "source", id_col: str = "doc_id", presented: Column | None = None
) -> DataFrame:
    """Build the tree of a data set and return the proof of every row.

    The rows of each value of ``tree_col`` ascend by id, then by leaf.  While
    several nodes remain, every 16 consecutive ones, fewer at the end, become
    their digest.  The trees' roots, ordered by that value's bytes with null
    first, are joined in the same way.

    Returns ``doc_id``, ``leaf``, ``steps`` (per level, the siblings' digests
    before and after), ``subroot`` (of the row's tree), ``root`` and
    ``presented``.  The last holds a leaf to be checked against the tree,
    computed by the caller from a copy of the row; by default it is the leaf.
    ``folded_root`` and ``siblings_digest`` work on ``steps``.

    Builders take aligned stretches of 256 nodes and append each node to a log
    when it is complete.  Positions in it follow from subtree sizes, so proofs
    are read without searching.  No tree is held by one task.

    Null ids come first.  Repeated rows are leaves of their own.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    checkpoint_dir(rows.sparkSession)
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("-")).alias("tree"),  # "-" sorts before "="
        F.col(id_col).alias("doc_id"),
        leaf.alias("digest"),
        (leaf if presented is None else presented).alias("presented"),
    )
    leaves = numbered(leaves, ["doc_id", "digest"])
    logs, subroots = climb(leaves.select("tree", "index", "leaves", "digest", F.struct("doc_id", "presented").alias("held")))
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "held")
    joined, roots = climb(numbered(trees, ["name"]).drop("name"))
    none = F.array().cast(STEPS)
    above = roots.select(
        "tree", F.col("index").alias("stretch"), none.alias("steps"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    )
    for log in reversed(joined):
        above = descend(log, above).select("held.*", "steps", F.col("digest").alias("subroot"), "root")
    for log in reversed(logs[1:]):
        above = descend(log, above).select("held.*", "steps", "subroot", "root")
    return descend(logs[0], above).select("held.doc_id", F.col("digest").alias("leaf"), "steps", "subroot", "root", "held.presented")

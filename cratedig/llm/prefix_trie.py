"""The trie of conversations that begin alike, and what sharing their openings would save.

A prefix is told by 128 bits: the exclusive or of a hash of each turn at its place. A prefix's parent is thus known
without looking at the row before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.llm.tree_totals import subtree_totals
from cratedig.operators.ordering import in_ranges, plus, running
from cratedig.session import Materializer

CHUNK = 10_000  # ids joined to one text


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over its chunks of ids, which come in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(node, digest.hexdigest())])


def _digests(done: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["key", "ends_sha256"])


def _ending(last: DataFrame, keep: Materializer) -> DataFrame:
    """(key, ends_sha256) for each node at which conversations end: the hash of their ids in order, joined by commas."""
    ranges = in_ranges(last, ["key", "conv_id"], keep)
    ranked = running(ranges, ["key", "conv_id"], {"rank": (F.count(F.lit(1)), plus)}, ["key"])
    chunks = ranked.groupBy("key", F.floor((F.col("rank") - 1) / CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = chunks.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids")
    return ordered.mapInArrow(_hashed, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; turns go by their number, null first, and those of one number by their
    content. ``conversations`` has the conv_id of every conversation if some have no turns. A node's name is its smallest
    member and its depth. n_convs is the number of its members, n_children that of its children, n_leaves that of the
    childless nodes below it or itself. saved_tokens sums up, over its subtree, each node's last text in UTF-8 bytes times
    its members but one. ends_sha256 is a hash of the ids of the members that end there, in ascending order.

    A null role or text counts as empty. Repeated rows are turns of their own. Rows without conv_id and other columns are
    left out. Without conversations there are no rows.
    """
    keep = Materializer(turns.sparkSession, "trie")
    known = turns.where("conv_id IS NOT NULL")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = known.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.octet_length(text).cast("long").alias("size"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("said"),
    )
    order = ["conv_id", "turn", "said"]
    ranges = in_ranges(said, order, keep)
    placed = running(ranges, order, {"depth": (F.count(F.lit(1)), plus)}, ["conv_id"])
    placed = keep(placed.withColumn("x", F.xxhash64("depth", "said", F.lit(1))).withColumn("y", F.xxhash64("depth", "said", F.lit(2))))
    placed = running(placed, order, {f"to_{lane}": (F.bit_xor(lane), lambda a, b: a.bitwiseXOR(b)) for lane in ("x", "y")}, ["conv_id"])

    def key(x: F.Column, y: F.Column) -> F.Column:
        return F.concat(F.lpad(F.hex(x), 16, "0"), F.lpad(F.hex(y), 16, "0"))

    root = key(F.lit(0), F.lit(0))
    x, y = F.col("to_x"), F.col("to_y")
    prefixes = keep(placed.select("conv_id", "depth", "size", key(x, y).alias("key"), key(x.bitwiseXOR(F.col("x")), y.bitwiseXOR(F.col("y"))).alias("parent")))

    ids = (known if conversations is None else conversations.where("conv_id IS NOT NULL")).select(F.col("conv_id").cast("long")).distinct()
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    top = top.select(root.alias("node"), F.lit(None).cast("string").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("size"))
    below = prefixes.groupBy(F.col("key").alias("node")).agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size")
    )
    nodes = named = keep(below.unionByName(top))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # Nodes on one path with equally many members have the same members: a chain without branches or ends. Its last node
    # stands for it, as all branches start there.
    chain = ["conv_id", "n_convs"]
    nodes = in_ranges(nodes.withColumn("saves", (F.col("n_convs") - 1) * F.col("size")), [*chain, "depth"], keep)
    chains = keep(
        nodes.groupBy(*chain).agg(
            F.max_by("node", "depth").alias("node"), F.min_by("parent", "depth").alias("parent"), F.max_by("n_children", "depth").alias("n_children"), F.sum("saves").alias("saves")
        ).withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    )
    totals = subtree_totals(chains.drop(*chain), ["n_leaves", "saves"], keep)
    totals = chains.select("node", *chain).join(totals, "node").select(*chain, "n_leaves", F.col("saves").alias("whole"))
    nodes = running(nodes, [*chain, "depth"], {"so_far": (F.sum("saves"), plus)}, chain).join(totals, chain)
    nodes = nodes.withColumn("saved_tokens", F.col("whole") - F.col("so_far") + F.col("saves"))

    ended = prefixes.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    last = ids.join(ended, "conv_id", "left").select("conv_id", F.coalesce("key", root).alias("key"))
    parents = named.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(_ending(last, keep).withColumnRenamed("key", "node"), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )

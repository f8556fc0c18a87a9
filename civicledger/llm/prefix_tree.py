"""Conversations as a tree of shared openings, built from containers that burst.

Every turn becomes a short id, and a conversation the chain of ids of its
openings. Equal conversations are merged first, so a conversation copied a
million times is one row. All conversations start in the root's container;
a container with too many of them bursts by the next turn's id, and the opening
that led to it becomes a head. What is left in a container is sorted and swept
once from left to right, with only the current conversation's turns in memory.

A head stands above more than a fixed share of all openings, so there are at
most ``HEADS`` of them, however large the table is. Their figures are added up
from the topmost nodes of their containers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.runtime import ship_code, stored

HEADS = 10_000
CONTAINER = 250
TURNS_AT_ONCE = 4
ID_BITS = 13
ROWS = 8192

PATHS = "conv_id long, key binary, path array<binary>, sizes array<long>"
NODES = ("key binary, parent binary, top boolean, depth long, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _said(turns: DataFrame) -> DataFrame:
    """A conversation's turns in order, each as an id of its role and text and the text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    written = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", F.unhex(F.substring(F.sha2(written, 256), 1, 32)).alias("id"),
                    F.char_length(text).cast("long").alias("size"))
    return turns.select(F.col("conv_id").cast("long"), turn.alias("said"))


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for every opening of a conversation: equal keys are equal openings."""
    for batch in batches:
        paths = []
        for ids in batch.column(1).to_pylist():
            key, path = b"", []
            for turn in ids:
                key = hashlib.blake2b(key + turn, digest_size=16).digest()
                path.append(key)
            paths.append(path)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([p[-1] if p else b"" for p in paths], pa.binary()),
             pa.array(paths, pa.list_(pa.binary())), batch.column(2)], ["conv_id", "key", "path", "sizes"])


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per key over its lists of ids, which arrive in order."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = key, hashlib.sha256(ids.encode())
        yield _digests(done)
    if current is not None:
        yield _digests([(current, digest.hexdigest())])


def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends"])


def _distinct_conversations(paths: DataFrame) -> DataFrame:
    """One row per distinct conversation: how many hold it, the smallest id, and a checksum of all ids in order.

    Ids are joined to text in ranges of 8,192 possible ids before they meet,
    so a conversation that very many share arrives as few rows.
    """
    ranges = paths.groupBy("key", F.shiftright("conv_id", ID_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ranges.repartition("key").sortWithinPartitions("key", "range").select("key", "ids").mapInArrow(
        _digest_lists, "key binary, ends string")
    merged = paths.groupBy("key").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                      F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return merged.join(ends, "key")


@dataclass
class Node:
    """An opening and what is known of the conversations that begin with it."""

    key: bytes
    parent: bytes | None
    depth: int
    size: int
    top: bool = False
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS

    def add(self, conv_id: int, n_convs: int, n_children: int = 0, n_leaves: int = 0, saved: int = 0) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    def finish(self) -> None:
        """Count the node itself, once everything under it is counted."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.size

    def row(self) -> tuple:
        return (self.key, self.parent, self.top, self.depth, self.conv_id, self.n_convs, self.n_children,
                self.n_leaves, self.saved, self.ends)


def sweep(conversations: Iterable[tuple]) -> Iterator[Node]:
    """The nodes under the heads, from distinct conversations sorted by path; children come before their parent.

    Each conversation is (path, sizes, number of heads above, n_convs, conv_id, ends).
    """
    branch: list[Node] = []

    def close() -> Node:
        node = branch.pop()
        node.finish()
        if branch:
            branch[-1].add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)
        return node

    for path, sizes, above, n_convs, conv_id, ends in conversations:
        shared = 0
        while shared < len(branch) and above + shared < len(path) and branch[shared].key == path[above + shared]:
            shared += 1
        while len(branch) > shared:
            yield close()
        for i in range(above + shared, len(path)):
            branch.append(Node(path[i], path[i - 1] if i else b"", i + 1, sizes[i], top=i == above))
        branch[-1].add(conv_id, n_convs)
        branch[-1].ends = ends
    while branch:
        yield close()


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("top", pa.bool_()), ("depth", pa.int64()),
                        ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                        ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows: list[tuple] = []
    for node in sweep(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
        rows.append(node.row())
        if len(rows) == ROWS:
            yield out()
            rows = []
    if rows:
        yield out()


def _burst(conversations: DataFrame) -> dict[bytes, Node]:
    """Openings whose containers hold too many conversations, and the root.

    Only conversations under a head of the last level are looked at again, a few turns further on each time.
    """
    turns = conversations.agg(F.coalesce(F.sum(F.size("path")), F.lit(0))).first()[0]
    limit = max(CONTAINER, turns // HEADS)
    heads = {b"": Node(b"", None, 0, 0)}
    depth, last = 0, [b""]
    while last:
        under = conversations.where(F.size("path") > depth)
        if depth:
            under = under.where(F.get("path", F.lit(depth - 1)).isin(last))
        ahead = F.transform(F.slice("path", depth + 1, TURNS_AT_ONCE), lambda key, i: F.struct(
            key.alias("key"), F.get("path", i + depth - 1).alias("parent"), (i + depth + 1).alias("depth"),
            F.get("sizes", i + depth).alias("size")))
        found = under.select(F.inline(ahead)).groupBy("key", "parent", "depth", "size").count().where(
            F.col("count") > limit).drop("count").collect()
        for key, parent, level, size in found:
            heads[bytes(key)] = Node(bytes(key), bytes(parent or b""), level, size)
        depth += TURNS_AT_ONCE
        last = [node.key for node in heads.values() if node.depth == depth]
    return heads


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    * ``key``, ``parent``: the opening, and the one that is a turn shorter; ``depth``: its turns
    * ``conv_id``, ``n_convs``: smallest id and number of the conversations that begin with it; ``parent_conv_id``
    * ``n_children``, ``n_leaves``: openings one turn longer, and openings under it that nothing continues
    * ``saved_tokens``: characters that need not be stored again if each opening under it is stored once
    * ``ends_sha256``: checksum of the ids, in order and joined by commas, that end here

    Turns are ordered by ``turn``, nulls first. Null roles and texts are empty
    ones; repeated rows are turns of their own. ``conversations`` may name ids
    that have no turns. Rows without an id are left out, other columns
    ignored, and without conversations there are no rows.
    """
    spark = turns.sparkSession
    ship_code(spark)
    said = _said(turns)
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = said.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    paths, _ = stored(ordered.select("conv_id", "said.id", "said.size").mapInArrow(_openings, PATHS), "openings")
    distinct, _ = stored(_distinct_conversations(paths), "distinct-conversations")

    heads = _burst(distinct)
    below = F.filter("path", lambda key: ~key.isin(list(heads)))
    placed = distinct.withColumns({"above": F.size("path") - F.size(below), "container": F.get(below, F.lit(0))})
    columns = ["path", "sizes", "above", "n_convs", "conv_id", "ends"]
    inside = placed.where(F.col("container").isNotNull()).repartition("container").sortWithinPartitions("path")
    nodes, _ = stored(inside.select(*columns).mapInArrow(_swept, NODES), "nodes")

    # One row per head at most.
    for key, *figures in nodes.where("top").groupBy("parent").agg(
            F.min("conv_id"), F.sum("n_convs"), F.count(F.lit(1)), F.sum("n_leaves"), F.sum("saved_tokens")).collect():
        heads[bytes(key)].add(*figures)
    for key, conv_id, n_convs, ends in placed.where(F.col("container").isNull()).select(
            "key", "conv_id", "n_convs", "ends").collect():
        heads[bytes(key)].add(conv_id, n_convs)
        heads[bytes(key)].ends = ends
    for node in sorted(heads.values(), key=lambda node: -node.depth):
        node.finish()
        if node.parent is not None:
            heads[node.parent].add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)
    upper = [(*node.row(), None if node.parent is None else heads[node.parent].conv_id)
             for node in heads.values() if node.n_convs]
    upper = spark.createDataFrame(upper, NODES + ", parent_conv_id long")

    # Fewer conversations than a container holds share a parent that is no head, so no key of this join is hot.
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tops = nodes.where("top").join(F.broadcast(upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))), "parent")
    found = nodes.where("not top").join(parents, "parent").unionByName(tops).unionByName(upper)
    return found.select("key", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        "saved_tokens", "ends_sha256")

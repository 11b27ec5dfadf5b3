"""The tree of conversation beginnings: what many conversations share, and how much it would save to store it once.

A node stands for a sequence of turns with which at least one conversation
begins; the root is the empty sequence.  Sorted, conversations that begin alike
are neighbours, and the number of turns that two neighbours share (the LCP) is
an edge between them.  Taking the edges in descending order and joining the
conversations on both sides (union-find) builds the tree from its leaves:
every join makes, or adds to, a branching node at the depth of the edge, and
the nodes on the way up to it are complete.

Spark sorts the conversations into ranges and every task does this for its
own.  Only what lies on a range's first and last conversation can go on in its
neighbours.  The task hands on these two branches alone, with the sums of
everything finished that hangs on them, and the branches of many ranges are
joined in the same way until one task holds the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import keep

# Turns whose conversations one task joins; about 1 KB of memory each.
TASK_TURNS = 100_000

_KEY = 16  # bytes that name a node

# Bytes of conversation ids that are written to one digest chunk.
_CHUNK = 1 << 18


class _Part:
    """What is known of a node: sums over finished branches and ends, and the rows of finished children."""

    __slots__ = ("n", "first", "children", "leaves", "saved", "rows")

    def __init__(self, n=0, first=None, children=0, leaves=0, saved=0):
        self.n, self.first, self.children, self.leaves, self.saved, self.rows = n, first, children, leaves, saved, []

    def add(self, other: _Part) -> None:
        self.n += other.n
        if self.first is None or other.first is not None and other.first < self.first:
            self.first = other.first
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.rows += other.rows


class _Branch:
    """Neighbouring conversations joined down to ``depth``; ``parts`` holds what hangs on the path at each depth."""

    __slots__ = ("path", "words", "depth", "parts")

    def __init__(self, path: bytes, words: list[int], parts: dict[int, _Part]):
        self.path, self.words, self.depth, self.parts = path, words, len(words), parts

    def node(self, depth: int) -> bytes:
        return self.path[_KEY * (depth - 1):_KEY * depth] if depth else b""


def _shared_turns(a: _Branch, b: _Branch) -> int:
    low, high = 0, min(len(a.words), len(b.words))
    while low < high:  # a node's name follows from all turns up to it
        middle = (low + high + 1) // 2
        if a.node(middle) == b.node(middle):
            low = middle
        else:
            high = middle - 1
    return low


class _Forest:
    """Union-find over sorted branches; collects finished nodes in ``rows``."""

    def __init__(self, branches: list[_Branch], last_round: bool):
        self.branches, self.rows = branches, []
        self.group = list(range(len(branches)))
        # The outermost branches may go on in other ranges and stay unfinished.
        self.open = set() if last_round or not branches else {0, len(branches) - 1}
        shared = [_shared_turns(a, b) for a, b in zip(branches, branches[1:])]
        for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            self._join(self._find(i), self._find(i + 1), shared[i])
        if last_round and branches:
            self._finish(branches[self._find(0)], -1)

    def _find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def _finish(self, branch: _Branch, depth: int) -> None:
        """Complete the nodes of a branch that lie below ``depth``."""
        while branch.depth > depth:
            at, part = branch.depth, branch.parts.pop(branch.depth)
            leaves = part.leaves if part.children else 1
            saved = part.saved + ((part.n - 1) * branch.words[at - 1] if at else 0)
            for row in part.rows:
                self.rows[row][3] = part.first
            self.rows.append([branch.node(at), part.first, at, None, None, part.n, part.children, leaves, saved])
            branch.depth = at - 1
            if at:
                above = _Part(part.n, part.first, 1, leaves, saved)
                above.rows.append(len(self.rows) - 1)
                self._hang(branch, at - 1, above)

    @staticmethod
    def _hang(branch: _Branch, depth: int, part: _Part) -> None:
        if depth in branch.parts:
            branch.parts[depth].add(part)
        else:
            branch.parts[depth] = part

    def _join(self, a: int, b: int, depth: int) -> None:
        if a in self.open and b in self.open:  # the outermost branches meet last
            return
        if b in self.open or a not in self.open and len(self.branches[b].parts) > len(self.branches[a].parts):
            a, b = b, a
        for i in {a, b} - self.open:
            self._finish(self.branches[i], depth)
        for at, part in self.branches[b].parts.items():
            self._hang(self.branches[a], at, part)
        self.branches[b].parts = {}
        self.group[b] = a

    def unfinished(self) -> list[_Branch]:
        """The outermost branches; finished children learn the name of the node they hang on."""
        found = [self.branches[i] for i in sorted(self.open)]
        for branch in found:
            for depth, part in branch.parts.items():
                for row in part.rows:
                    self.rows[row][4] = branch.node(depth)
        return found


_SUMS = ("n", "first", "children", "leaves", "saved")


def _joiner(schema: pa.Schema, last_round: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches = []
        for batch in batches:
            for path, words, depths, *sums in zip(*[c.to_pylist() for c in batch.columns]):
                branches.append(_Branch(path, words, {d: _Part(*s) for d, *s in zip(depths, *sums)}))
        forest = _Forest(branches, last_round)
        branches = forest.unfinished()
        rows = [(*row, None) for row in forest.rows]
        for branch in branches:
            parts = sorted(branch.parts.items())
            rest = {"path": branch.path, "words": branch.words, "depths": [d for d, _ in parts]}
            rest |= {name: [getattr(p, name) for _, p in parts] for name in _SUMS}
            rows.append((None,) * (len(schema) - 1) + (rest,))
        for i in range(0, len(rows), 10_000):
            columns = zip(*rows[i:i + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return run


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            name, path = b"", []
            for digest in turns:
                name = hashlib.md5(name + digest).digest()
                path.append(name)
            paths.append(b"".join(path))
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), pa.array(paths, pa.binary()), batch.column("words")],
                                         ["conversation", "path", "words"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """Each conversation's nodes from its first turn on: ``conversation``, ``path`` (16 bytes a node) and ``words`` of each turn.

    Turns are ordered by number, NULL first, and those of equal number by a
    digest of their content.  A NULL role or text is empty.  ``conversations``
    may list ids (``key``) that have no turns.  Turns without a conversation's
    id are left out.  Other columns are ignored.  A conversation becomes one row
    of about 40 bytes a turn, however long its texts.
    """
    who, what = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    one = F.struct(F.col(turn).alias("turn"), F.unhex(F.md5(F.concat_ws(":", F.length(who), who, what))).alias("digest"),
                   F.regexp_count(what, F.lit(r"[^ \t-\r]+")).cast("bigint").alias("words"))
    rows = turns.select(F.col(key).alias("conversation"), one.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).alias("conversation"), F.lit(None).alias("turn")))
    ordered = rows.where("conversation is not null").groupBy("conversation").agg(
        F.sort_array(F.collect_list("turn")).alias("turn"))  # collect_list skips NULL
    return ordered.select("conversation", F.col("turn.digest").alias("turns"), F.col("turn.words").alias("words")).mapInArrow(
        _paths, f"conversation {dict(rows.dtypes)['conversation']}, path binary, words array<bigint>")


def conversation_tree(paths: DataFrame, task_turns: int | None = None) -> DataFrame:
    """All nodes of the tree over the conversations in ``paths`` (see :func:`conversation_paths`).

    Returns ``node`` (its name, empty for the root), ``depth``, ``conversation``
    (the smallest id that begins so), ``parent`` (that of the node above),
    ``conversations`` that begin so, ``children``, ``leaves`` below or at the
    node, and ``saved_words``: the words that need not be stored if every node
    from here on is stored once.  Without conversations there is no node.
    """
    kind = dict(paths.dtypes)["conversation"]
    # Equal conversations are counted first, so copies take no room in a task.
    branches = paths.groupBy("path").agg(F.any_value("words").alias("words"), F.count(F.lit(1)).alias("n"),
                                         F.min("conversation").alias("first"))
    none = F.array(F.lit(0).cast("bigint"))
    branches = keep(branches.select("path", "words", F.array(F.size("words")).alias("depths"), F.array("n").alias("n"),
                                    F.array("first").alias("first"), none.alias("children"), none.alias("leaves"),
                                    none.alias("saved")), "conversation-branches")
    spark, finished = paths.sparkSession, []
    layout = branches.schema.simpleString()
    schema = (f"node binary, conversation {kind}, depth int, parent {kind}, parent_node binary, conversations bigint, "
              f"children bigint, leaves bigint, saved_words bigint, rest {layout}")
    arrow = spark.createDataFrame([], schema).toArrow().schema
    while True:
        n, turns = branches.agg(F.count(F.lit(1)), F.sum(F.size("words") + 1)).first()
        # A task hands on two branches, so with four or more each round halves them at least.
        tasks = min(-(-(turns or 0) // (task_turns or TASK_TURNS)), n // 4)
        dealt = branches.repartitionByRange(tasks, "path") if tasks > 1 else branches.coalesce(1)
        joined = keep(dealt.sortWithinPartitions("path").mapInArrow(_joiner(arrow, tasks <= 1), schema), "conversation-nodes")
        finished.append(joined.where("rest is null").drop("rest"))
        if tasks <= 1:
            break
        branches = joined.where("rest is not null").select("rest.*")
    nodes = reduce(DataFrame.unionByName, finished)
    if len(finished) > 1:
        # Nodes on the branches between ranges: two branches a task at most.
        above = reduce(DataFrame.unionByName, finished[1:]).select(
            F.col("node").alias("parent_node"), F.col("conversation").alias("found"))
        below = nodes.where("parent_node is not null").join(above, "parent_node").withColumn("parent", F.col("found"))
        nodes = nodes.where("parent_node is null").unionByName(below.drop("found"))
    return nodes.drop("parent_node")


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, waiting, size = ["node", "first", "ids"], [], 0
    node = first = None

    def chunk() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([first]), pa.array([",".join(waiting)])], names)

    for batch in batches:
        for own, key in zip(*[c.to_pylist() for c in batch.columns]):
            if waiting and (own != node or size > _CHUNK):
                yield chunk()
                waiting, size = [], 0
            if not waiting:
                node, first = own, key
            waiting.append(str(key))
            size += len(waiting[-1]) + 1
    if waiting:
        yield chunk()


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node = digest = None
    for batch in batches:
        found = []
        for own, ids in zip(*[c.to_pylist() for c in batch.select(["node", "ids"]).columns]):
            if own == node:
                digest.update(b",")
            else:
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the ids, ascending and comma-separated, of the conversations that end there.

    Ids are integers.  Sorted ranges of them are joined to chunks, so a node at
    which very many conversations end is no burden for one task.
    """
    ends = paths.select(F.expr(f"substring(path, -{_KEY}, {_KEY})").alias("node"), "conversation")
    chunks = ends.repartitionByRange("node", "conversation").sortWithinPartitions("node", "conversation").mapInArrow(
        _chunks, "node binary, first bigint, ids string")
    return chunks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _digests, "node binary, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of conversation beginnings, with a digest of the conversations that end there."""
    paths = keep(conversation_paths(turns, conversations), "conversation-paths")
    nodes = conversation_tree(paths).join(end_digests(paths), "node", "left")
    return nodes.select(
        F.col("conversation").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"),
        F.col("parent").alias("parent_conv_id"), F.col("conversations").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

"""The trie of all conversations: which ones begin alike, and what a cache of shared beginnings saves.

Every different sequence of first turns is a node. Conversations are sorted by the digests of their
turns, so the members of a node lie side by side. LCP(i) is the number of turns that conversation i
has in common with the one before it; a node of depth d reaches from a member as far as no LCP falls
below d. A sparse table holds the smallest LCP of every run of 2, 4, 8, ... conversations; with it each
candidate prefix finds its left and its right end by binary search on its own, in any order.

The sorted conversations are cut into blocks of bounded size. What is counted for a node is a sum over
its members, given each member's LCP, so a node that reaches over several blocks is the sum of its
parts; such nodes are few, since each has a member at the edge of a block. A text enters only
as the digest and the length of its turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiworks.llm.storage import stored

#: Turns that one block holds, unless a single conversation has more.
BLOCK_TURNS = 1 << 17
NOBODY = hashlib.sha256().hexdigest()


def digested(turns: DataFrame, key: str) -> DataFrame:
    """Each conversation with its turns in order: ``turns``, 32 hexadecimal digits of each end to end, and the
    ``lengths`` of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
                    F.length(text).cast("bigint").alias("length"))
    marks = turns.filter(F.col(key).isNotNull()).select(key, mark.alias("mark"))
    return marks.groupBy(key).agg(F.sort_array(F.collect_list("mark")).alias("marks"))


def packed_blocks(conversations: DataFrame, key: str, block_turns: int) -> DataFrame:
    """The conversations in order, many to a row: their keys, numbers of turns, digests and text lengths,
    with the digests of the first and the last one."""
    ordered = conversations.select(
        F.unhex(F.array_join("marks.digest", "")).alias("path"), F.col(key).cast("bigint").alias("id"),
        F.col("marks.length").alias("lengths")).repartitionByRange("path", "id").sortWithinPartitions("path", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, int, np.ndarray]] = []
        turns = 0

        def block() -> pa.RecordBatch:
            paths, ids, lengths = zip(*held)
            values = (paths[0], paths[-1], ids[0], b"".join(paths), np.array(ids).tobytes(),
                      np.array([len(x) for x in lengths], np.int64).tobytes(), np.concatenate(lengths).tobytes())
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.int64() if isinstance(v, int) else pa.binary()) for v in values],
                names=["first", "last", "first_id", "paths", "ids", "sizes", "lengths"])

        for batch in batches:
            lengths = batch.column(2)
            for i, (path, key_) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                held.append((path, key_, lengths[i].values.to_numpy()))
                turns += len(path) // 16 + 1
                if turns >= block_turns:
                    yield block()
                    held.clear()
                    turns = 0
        if held:
            yield block()

    return ordered.mapInArrow(run, "first binary, last binary, first_id bigint, paths binary, ids binary, sizes binary, lengths binary")


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two conversations have in common; -1 if one does not exist."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // 16
    x, y = (np.frombuffer(s, np.uint64, 2 * n).reshape(-1, 2) for s in (a, b))
    other = np.flatnonzero((x != y).any(1))
    return int(other[0]) if len(other) else n


class Smallest:
    """Range minima by a sparse table: level k holds the smallest of every 2**k entries in a row."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest of the entries begin..end, both included."""
        level = np.frexp((end - begin + 1).astype(np.float64))[1] - 1
        out = np.empty(len(begin), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][begin[at]], self.levels[k][end[at] - (1 << int(k)) + 1])
        return out

    def extent(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For members ``at`` the first and the last one reached without an entry below ``least``, where
        entry i stands between members i - 1 and i. Each is a binary search by halving steps."""
        n = len(self.levels[0])
        left, right = at.copy(), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            low = left - step + 1  # the entries low..left lie between the members low - 1 and left
            free = (low >= 1) & (level[np.clip(low, 0, len(level) - 1)] >= least)
            left = np.where(free, left - step, left)
            free = (right + step < n) & (level[np.clip(right + 1, 0, len(level) - 1)] >= least)
            right = np.where(free, right + step, right)
        return left, right


def lcps(paths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of turns each conversation has in common with the one before it; entry 0 is 0."""
    size = np.diff(first)
    both = np.append(0, np.minimum(size[1:], size[:-1]))
    begin = np.append(0, np.cumsum(both))
    step = np.arange(begin[-1]) - np.repeat(begin[:-1], both)
    here = np.repeat(first[:-1], both) + step
    there = np.repeat(np.append(0, first[:-2]), both) + step
    other = np.flatnonzero((paths[here] != paths[there]).any(1))
    owner = np.searchsorted(begin, other, "right") - 1
    out = both.copy()
    np.minimum.at(out, owner, step[other])
    return out


def chain(path: bytes, depth: int) -> list[bytes]:
    """Names of the first ``depth`` + 1 prefixes of a conversation, the empty one included."""
    h = hashlib.md5()
    out = [h.digest()]
    for d in range(depth):
        h.update(path[16 * d:16 * d + 16])
        out.append(h.copy().digest())
    return out


def trie_nodes(path_bytes: bytes, ids: np.ndarray, size: np.ndarray, length: np.ndarray, before: bytes | None,
               after: bytes | None) -> pa.Table:
    """The nodes of a block's conversations. ``before`` and ``after`` are the conversations around the block;
    nodes that they belong to, too, are parts and have a ``node`` name."""
    n = len(ids)
    paths = np.frombuffer(path_bytes, np.uint64).reshape(-1, 2)
    first = np.append(0, np.cumsum(size))
    lcp = lcps(paths, first)
    inner = Smallest(lcp)
    ends = [path_bytes[:16 * size[0]], path_bytes[len(path_bytes) - 16 * size[-1]:]]
    edge = common_turns(before, ends[0]), common_turns(ends[1], after)
    lcp[0] = edge[0]
    following = np.append(lcp[1:], edge[1])

    # Candidates: what neighbours have in common, and every whole conversation.
    at = np.concatenate([np.arange(1, n), np.arange(n)])
    depth = np.concatenate([lcp[1:], size])
    left, right = inner.extent(at, depth)
    _, once, node = np.unique(left * (int(size.max(initial=0)) + 1) + depth, return_index=True, return_inverse=True)
    begins = np.bincount(node[:n - 1], size[1:] > lcp[1:], len(once)).astype(np.int64)
    left, right, depth = left[once], right[once], depth[once]

    # A candidate's members also share all shorter prefixes, down to where others join them.
    wider = np.maximum(np.where(left > 0, lcp[left], -1), np.where(right < n - 1, following[right], -1))
    many = depth - wider
    own = np.repeat(np.arange(len(once)), many)
    d = np.repeat(wider + 1, many) + np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
    l, r = left[own], right[own]

    # A node's own turn and the sums over its members.
    read = np.append(0, np.cumsum(length))
    upto = lambda i, k: read[first[i] + k] - read[first[i]]
    whole = upto(np.arange(n), size)
    fresh = whole - upto(np.arange(n), np.maximum(lcp, 0))
    total, news, leaf = (np.append(0, np.cumsum(x)) for x in (whole, fresh, following < size))
    above = upto(l, np.maximum(d - 1, 0))
    written = news[r + 1] - news[l + 1] + whole[l] - np.where(lcp[l] >= d, upto(l, np.maximum(lcp[l], 0)), above)
    saved = total[r + 1] - total[l] - (r - l + 1) * above - written
    children = np.where(d == depth[own], begins[own], 0) + ((size[l] > d) & (lcp[l] <= d))

    # Parents, and the nodes that reach over the block's edges.
    least = Smallest(ids)
    up = np.maximum(d - 1, 0)
    pl, pr = inner.extent(l, up)
    parent_id = least.between(pl, pr)
    names = [chain(p, max(e, 0)) for p, e in zip(ends, edge)]

    def name(l: np.ndarray, r: np.ndarray, d: np.ndarray) -> np.ndarray:
        out = np.full(len(d), None, object)
        for i in np.flatnonzero((l == 0) & (d <= edge[0])):
            out[i] = names[0][d[i]]
        for i in np.flatnonzero((r == n - 1) & (d <= edge[1])):
            out[i] = names[1][d[i]]
        return out

    part, parent = name(l, r, d), name(pl, pr, up)
    root = d == 0
    parent[root] = None
    # Members that end at a node are its first ones, in the order of their keys.
    run = np.flatnonzero(np.append(True, (lcp[1:] < size[1:]) | (size[:-1] != size[1:]))) if n else np.zeros(0, int)
    stop = dict(zip(run.tolist(), np.append(run[1:], n).tolist()))
    text = [",".join(map(str, ids[i:stop[i]].tolist())) if s == k and i in stop else "" for i, s, k in
            zip(l.tolist(), size[l].tolist(), d.tolist())]
    return pa.table({
        "node": pa.array(part, pa.binary()), "parent": pa.array(parent, pa.binary()), "conv_id": least.between(l, r), "depth": d,
        "parent_conv_id": pa.array(parent_id, mask=root | np.array([p is not None for p in parent], bool)),
        "n_convs": r - l + 1, "n_children": children, "n_leaves": leaf[r + 1] - leaf[l], "saved_tokens": saved,
        "ends": pa.array([t if p is not None else None for t, p in zip(text, part)], pa.string()),
        "first_end": ids[l],
        "ends_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else NOBODY for t in text]})


def joined_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ``ends`` of every ``node``, joined by commas in order. The pieces pass by one at a time, so
    their number does not matter."""
    ordered = parts.filter("ends <> ''").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, h = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([h.hexdigest()])], names=["node", "digest"])
        for batch in batches:
            for name, ends in zip(batch.column(0), batch.column(2)):
                if name.as_py() != node:
                    if h:
                        yield done()
                    node, h = name.as_py(), hashlib.sha256()
                else:
                    h.update(b",")
                h.update(ends.as_buffer())
        if h:
            yield done()

    return ordered.mapInArrow(run, "node binary, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """A row for each different sequence of first turns: ``conv_id``, the smallest key of its members, ``depth``,
    ``parent_conv_id`` (that of the sequence without its last turn; NULL for the empty one), ``n_convs``
    members, ``n_children`` longer sequences by one turn, ``n_leaves`` in its subtree that nothing continues,
    ``saved_tokens``, the code points of turns in its subtree that members after the first repeat, and
    ``ends_sha256``, the digest of the keys of members that end there, ascending between commas.

    ``turns`` has ``key`` (a whole number), turn, role and text. Turns count by number, NULL first; equal
    numbers count in the order of a digest of role and text, and repeated rows are turns of their own. NULL
    roles and texts are empty. Rows without a key belong to no conversation. ``conversations`` may name
    further keys, whose conversations have no turns. Without conversations there is no node."""
    found = digested(turns, key)
    if conversations is not None:
        empty = conversations.select(key).filter(F.col(key).isNotNull()).distinct().join(found, key, "left_anti")
        found = found.unionAll(empty.withColumn("marks", F.array().cast(found.schema["marks"].dataType)))
    blocks = stored(packed_blocks(found, key, block_turns), "conversations")
    # Only the edges of blocks pass through this window, one row for each block.
    order = Window.orderBy("first", "first_id")
    edges = blocks.select("first_id", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, *numbers = (batch.column(c)[row].as_py() for c in ("paths", "ids", "sizes", "lengths", "before", "after"))
                yield from trie_nodes(path, *(np.frombuffer(x, np.int64) for x in numbers[:3]), *numbers[3:]).to_batches()

    nodes = stored(blocks.join(edges, "first_id").mapInArrow(
        run, "node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
             "n_leaves bigint, saved_tokens bigint, ends string, first_end bigint, ends_sha256 string"), "nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parts = nodes.filter("node is not null")
    sums = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in columns[3:7]))
    wide = stored(sums.join(joined_digests(parts), "node", "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.lit(NOBODY))), "wide_nodes")
    parents = wide.select(F.col("node").alias("parent"), F.col("conv_id").alias("wide_parent"))
    both = nodes.filter("node is null").select("parent", *columns).unionAll(wide.select("parent", *columns))
    return both.join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("wide_parent", "parent_conv_id")).select(columns)

"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join is a T-occurrence search. Two sets of similarity s share at least s times the shingles of
either, so of a set's shingles all but a few, its long posting lists, can be skipped when looking
for partners: every partner also occurs in one of the few short lists. Candidates from the short
lists are then probed in the long ones.

1. Documents are reduced to sets of shingles; equal sets become one. A set of n shingles that has more
   than (1 - s) n for itself has no partner. Most such sets show in a fixed share of all fingerprints,
   so only that share is compared first, and those sets are done.
2. All shingles of the other sets are counted in ranges of their fingerprints, which gives every
   posting list's length.
3. Each short list names a pivot, the member with the fewest shingles of its own, and members are
   probed against pivots. A group of near copies thus takes as many probes as it has members.
4. Two similar sets share a short list and thus a pivot. What is not similar to its pivot is
   therefore counted against the pivot's other members, in blocks of bounded size.
5. Links join sets into components, which take the smallest key of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.arrays import mixed, owners, pieces, spans, windows, word_fingerprints
from kpiworks.llm.storage import stored
from kpiworks.sources.tables import read_table

_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
HELD_SHINGLES = 750_000
RANGE_SHINGLES = 1_500_000
PIECE_BYTES = 1 << 20


def shingle_sets(data: np.ndarray, offs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, text by text and sorted, and where each text's begin.
    Texts of fewer words than ``size`` have one shingle, their whole sequence."""
    inside = _WORD[data]
    starts, _ = spans(inside, offs)
    words, first = word_fingerprints(data, inside, starts), owners(starts, offs)
    keys, begin = windows(words, first, size)
    row = np.searchsorted(first, begin, "right") - 1
    n = np.diff(first)
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        if len(short):
            h = mixed(np.full(len(short), k, np.uint64))
            for j in range(k):
                h = mixed(h + words[first[short] + j])
            keys, row = np.concatenate([keys, h]), np.concatenate([row, short])
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def set_names(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each set; 0 for empty ones."""
    n = np.diff(first)
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        out[some] = mixed(np.add.reduceat(mixed(keys + np.uint64(1)), first[:-1][some]) + n[some].astype(np.uint64)) | np.uint64(1)
    return out


def sampled(keys: np.ndarray, share: int) -> np.ndarray:
    """Which shingles belong to the first ``share`` hundredths of all fingerprints. The lowest bits
    decide, so that the sampled ones still spread over all ranges."""
    return (keys & np.uint64(65535)) * np.uint64(100) < np.uint64(share * 65536)


def number_of_ranges(shingles: int | None) -> int:
    """How many ranges keep each within the memory of a task."""
    return int(min(65536, max(8, (shingles or 0) // RANGE_SHINGLES)))


def name_sets(docs: DataFrame, key: str, text: str, size: int, share: int) -> DataFrame:
    """Per document its key, the name of its set, the set's size and how many of it are sampled."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, PIECE_BYTES):
            keys, first = shingle_sets(piece.data, piece.offs, size)
            before = np.append(0, np.cumsum(sampled(keys, share)))
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column(0), pa.array(set_names(keys, first).view(np.int64)), pa.array(np.diff(first)),
                 pa.array(np.diff(before[first]))], names=[key, "set", "n", "k"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, set bigint, n bigint, k bigint")


def list_shingles(docs: DataFrame, text: str, size: int, ranges: int, share: int = 100) -> DataFrame:
    """The sampled shingles of every set in ranges of fingerprints: names of sets, their sizes, how many
    shingles each has in the range, and the lowest 48 bits of those. A task lists equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys, owner, n = (np.concatenate(x) for x in zip(*held))
            held.clear()
            part = (keys >> np.uint64(48)) * np.uint64(ranges) >> np.uint64(16)
            order = np.argsort(part, kind="stable")
            keys, owner, n, part = keys[order], owner[order], n[order], part[order].astype(np.int64)
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            sets, sizes, counts, raw = [], [], [], []
            for lo, hi in zip(edges[:-1], edges[1:]):
                new = np.flatnonzero(np.concatenate([[True], owner[lo + 1:hi] != owner[lo:hi - 1]]))
                sets.append(owner[lo:hi][new].tobytes())
                sizes.append(n[lo:hi][new].astype(np.uint32).tobytes())
                counts.append(np.diff(np.append(new, hi - lo)).astype(np.uint32).tobytes())
                raw.append(keys[lo:hi].view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
            return pa.RecordBatch.from_arrays(
                [pa.array(part[edges[:-1]].astype(np.int32)), *(pa.array(x, pa.binary()) for x in (sets, sizes, counts, raw))],
                names=["part", "sets", "sizes", "counts", "shingles"])

        for piece in pieces(batches, text, PIECE_BYTES):
            keys, first = shingle_sets(piece.data, piece.offs, size)
            names, n = set_names(keys, first), np.diff(first)
            _, once = np.unique(names, return_index=True)
            new = np.zeros(len(names), bool)
            new[once] = ~np.isin(names[once], seen) & (n[once] > 0)
            seen = np.union1d(seen, names[new])
            take = np.repeat(new, n) & sampled(keys, share)
            held.append((keys[take], np.repeat(names, n)[take], np.repeat(n, n)[take]))
            if sum(len(k) for k, *_ in held) >= HELD_SHINGLES:
                yield flush()
        if sum(len(k) for k, *_ in held):
            yield flush()

    return docs.select(text).mapInArrow(run, "part int, sets binary, sizes binary, counts binary, shingles binary")


def shared_in_range(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of a range that more than one set has: the set, the set's size, and the shingle as
    48 bits of its fingerprint below 16 bits for the length of its posting list, so that their order
    is from short to long lists. Sorted by set."""
    counts = unpacked(rows, "counts", np.uint32)
    owner, n = (np.repeat(unpacked(rows, x, kind), counts) for x, kind in (("sets", np.uint64), ("sizes", np.uint32)))
    raw = np.zeros((len(owner), 8), np.uint8)
    raw[:, :6] = unpacked(rows, "shingles", np.uint8).reshape(-1, 6)
    keys = raw.view(np.uint64)[:, 0]
    order = np.lexsort((owner, keys))
    keys, owner, n = keys[order], owner[order], n[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner, n = keys[new], owner[new], n[new]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    length = np.repeat(np.diff(edges), np.diff(edges))
    some = length > 1
    code = np.minimum(length[some], 65535).astype(np.uint64) << np.uint64(48) | keys[some]
    order = np.argsort(owner[some], kind="stable")
    return owner[some][order], n[some][order], code[order]


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal entries begin, and their lengths."""
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return begin, np.diff(np.append(begin, len(keys)))


def by_group(group: np.ndarray, name: str, **columns: np.ndarray) -> pa.Table:
    """A row for each group number with its entries of every column, packed."""
    order = np.argsort(group, kind="stable")
    begin, n = runs(group[order])
    out = {name: pa.array(group[order][begin], pa.int32())}
    for column, values in columns.items():
        values = values[order]
        out[column] = pa.array([values[b:b + k].tobytes() for b, k in zip(begin, n)], pa.binary())
    return pa.table(out)


def home(sets: np.ndarray, ranges: int) -> np.ndarray:
    """Where what the ranges know of a set is put together."""
    return (sets % np.uint64(ranges)).astype(np.int32)


def unpacked(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """The packed entries of all rows."""
    return np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in rows[column].combine_chunks()])


def shared_counts(lists: DataFrame, ranges: int) -> DataFrame:
    """How many of its listed shingles each set has in common with others; sets without any have no row."""

    def count(rows: pa.Table) -> pa.Table:
        owner, _, _ = shared_in_range(rows)
        begin, m = runs(owner)
        return by_group(home(owner[begin], ranges), "home", sets=owner[begin], counts=m.astype(np.uint32))

    def total(rows: pa.Table) -> pa.Table:
        sets, back = np.unique(unpacked(rows, "sets", np.uint64), return_inverse=True)
        m = np.bincount(back, unpacked(rows, "counts", np.uint32)).astype(np.int64)
        return pa.table({"set": sets.view(np.int64), "common": m})

    return lists.groupBy("part").applyInArrow(count, "home int, sets binary, counts binary").groupBy(
        "home").applyInArrow(total, "set bigint, common bigint")


def sets_with_partners(lists: DataFrame, ranges: int, percent: int) -> DataFrame:
    """Sets of which so many shingles occur in other sets that one may be similar: set, n and its
    ``shared`` shingles from short to long posting lists."""

    def gather(rows: pa.Table) -> pa.Table:
        owner, n, code = shared_in_range(rows)
        return by_group(home(owner, ranges), "home", sets=owner, sizes=n, codes=code)

    def assemble(rows: pa.Table) -> pa.Table:
        sets, n, code = (unpacked(rows, x, kind) for x, kind in
                         (("sets", np.uint64), ("sizes", np.uint32), ("codes", np.uint64)))
        order = np.lexsort((code, sets))
        sets, n, code = sets[order], n[order], code[order]
        begin, m = runs(sets)
        able = 100 * m >= percent * n[begin].astype(np.int64)
        code = code[np.repeat(able, m)]
        edges = np.append(0, np.cumsum(m[able]))
        shared = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(code.view(np.int64)))
        return pa.table({"set": sets[begin[able]].view(np.int64), "n": n[begin[able]].astype(np.int64), "shared": shared})

    codes = lists.groupBy("part").applyInArrow(gather, "home int, sets binary, sizes binary, codes binary")
    return codes.groupBy("home").applyInArrow(assemble, "set bigint, n bigint, shared array<bigint>")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right one. Only lists that both sides have
    are merged, a few thousand at a time."""
    a, b = np.concatenate(left), np.concatenate(right)
    row_a, row_b = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (left, right))
    common = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    for lo in range(0, len(common), 4096):
        some = common[lo:lo + 4096]
        sides = []
        for keys, row, n in ((a, row_a, len(left)), (b, row_b, len(right))):
            at = np.minimum(np.searchsorted(some, keys), len(some) - 1)
            hit = some[at] == keys
            side = np.zeros((n, len(some)), np.float32)
            side[row[hit], at[hit]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def links_in_block(apart: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """Links that join the sets of ``apart`` to similar ``members``: of all pairs found, as many as
    connect the same sets."""
    sides = []
    for rows in (apart, members):
        sides.append((rows["set"].to_numpy(), rows["n"].to_numpy(),
                      [x.values.to_numpy() for x in rows["shared"].combine_chunks()]))
    (a, n_a, left), (b, n_b, right) = sides
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    if len(a) and len(b):
        both = overlaps(left, right)
        hit = 100 * both >= percent * (n_a[:, None] + n_b[None, :] - both)
        for i, j in zip(*np.nonzero(hit)):
            root[top(int(a[i]))] = top(int(b[j]))
    found = [(x, top(x)) for x in list(root) if top(x) != x]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def similar_links(sets: DataFrame, percent: int, block: int = 1024) -> DataFrame:
    """Links (a, b) that connect all similar sets. ``sets``: set, n and its ``shared`` shingles from
    short to long posting lists."""
    n, m = F.col("n"), F.size("shared")
    least = F.ceil(n * percent / 100)
    short = F.slice("shared", 1, F.greatest(m - least + 1, F.lit(0)).cast("int"))
    postings = sets.select("set", (n - m).alias("own"), F.explode(short).alias("shingle"))
    pivots = postings.groupBy("shingle").agg(F.min(F.struct("own", "set")).alias("p"), F.count("*").alias("k")).filter("k > 1")
    pairs = stored(postings.join(pivots, "shingle").select("set", F.col("p.set").alias("pivot")).distinct(), "pivots")
    whole = sets.select(F.col("set").alias("pivot"), n.alias("pn"), F.col("shared").alias("ps"))
    both = F.size(F.array_intersect("shared", "ps"))
    probed = pairs.filter("set <> pivot").join(sets, "set").join(whole, "pivot").select(
        "pivot", "set", (100 * both >= percent * (n + F.col("pn") - both)).alias("similar"))
    probed = stored(probed, "probes")
    sizes = probed.groupBy("pivot").agg(F.count_if(~F.col("similar")).alias("apart"), F.count("*").alias("k"))
    sizes = sizes.filter("apart > 0 and k > 1").select(
        "pivot", F.ceil(F.col("apart") / block).cast("int").alias("u"), F.ceil(F.col("k") / (4 * block)).cast("int").alias("v"))
    rows = probed.join(sizes, "pivot").join(sets, "set")
    number = lambda k: F.pmod(F.xxhash64("set"), F.col(k)).cast("int")
    every = lambda k: F.explode(F.sequence(F.lit(0), F.col(k) - 1))
    columns = ["pivot", "ub", "vb", "set", "n", "shared"]
    apart = rows.filter(~F.col("similar")).withColumn("ub", number("u")).withColumn("vb", every("v")).select(columns)
    members = rows.withColumn("vb", number("v")).withColumn("ub", every("u")).select(
        *(F.col(c).alias(f"m_{c}") for c in columns))
    rest = apart.groupBy(columns[:3]).cogroup(members.groupBy([f"m_{c}" for c in columns[:3]])).applyInArrow(
        lambda x, y: links_in_block(x, y.rename_columns(columns), percent), "a bigint, b bigint")
    return probed.filter("similar").select(F.col("set").alias("a"), F.col("pivot").alias("b")).unionAll(rest)


def join_components(links: DataFrame) -> DataFrame:
    """The smallest set connected to each linked set. Each round takes the smallest label among the
    neighbours and then that label's own, so long chains shorten by half."""
    both = stored(links.unionAll(links.select("b", "a")).distinct().toDF("set", "next"), "links")
    labels = stored(both.groupBy("set").agg(F.least("set", F.min("next")).alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("next", "other"), "next").groupBy("set").agg(F.min("other").alias("other"))
        new = labels.join(near, "set").select("set", "label", F.least("label", "other").alias("new"))
        jump = labels.toDF("new", "further")
        new = stored(new.join(jump, "new").select("set", F.least("new", "further").alias("label"),
                                                  (F.least("new", "further") < F.col("label")).alias("moved")), "labels")
        labels = new.select("set", "label")
        if new.filter("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_shingles`` and ``component_id``, the smallest key among the
    documents it is linked to, directly or through others.

    Two documents are linked if their sets of ``size``-word shingles share at least ``percent`` of
    all their shingles. Words are parted by ASCII white space; A-Z count as a-z. Texts of fewer
    words are one shingle. NULL texts and texts without words are linked to nothing, not even
    to each other; rows of equal text are linked, whatever their keys."""
    share = min(100, 3 * (100 - percent))
    names = stored(name_sets(docs, key, text, size, share), "sets")
    classes = names.filter("n > 0").groupBy("set").agg(
        F.min(key).alias("first"), F.first("n").alias("n"), F.first("k").alias("k"))
    ranges = number_of_ranges(classes.agg(F.sum("k")).first()[0])
    common = shared_counts(list_shingles(docs, text, size, ranges, share), ranges)
    alone = F.col("k") - F.coalesce("common", F.lit(0))
    able = stored(classes.join(common, "set", "left").filter(100 * alone <= (100 - percent) * F.col("n")), "able")
    ranges = number_of_ranges(able.agg(F.sum("n")).first()[0])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        able.select("first"), F.col("key").eqNullSafe(F.col("first")), "left_semi")
    sets = stored(sets_with_partners(list_shingles(texts, "text", size, ranges), ranges, percent), "similar")
    labels = join_components(similar_links(sets, percent))
    joined = classes.join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    least = joined.groupBy("label").agg(F.min("first").alias("component_id"))
    found = joined.join(least, "label").select("set", "component_id")
    return names.join(found, "set", "left").select(
        key, F.col("n").alias("n_shingles"), F.coalesce("component_id", key).alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among ``documents``: shingles of three words, nine tenths in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 3, 90)

"""Removal of passages that repeat across a corpus, by sorting its suffixes with a difference cover.

Suffixes are told apart up to ``length`` bytes, which is all that matters for passages of that
length. The difference cover is a set of 8 residues modulo 57 that has every difference: any two
positions have a common shift below 57 that brings both to sampled residues.

1. Sampled suffixes are named. The name of three bytes is their value, that of nine bytes the
   triple of such names, and so on until a name spans ``length`` - 56 bytes. Names are 64-bit
   fingerprints, so equal names need no ranks from a global sort before the next level.
2. Names are sorted across the corpus in ranges, and neighbours compared. Where a sampled name is
   unique, no passage that holds it repeats. Names of whole stretches, cut where the text itself
   says so, are sorted along with them and settle long copies at once.
3. The remaining suffixes are merged into the order by their names of ``length`` bytes, sorted in
   ranges again, and compared with their neighbours: all but the first of equal ones repeat.

Documents lie in pieces of consecutive keys, so the order of pieces is the order of documents. A
piece sends each name once, however often it occurs, and gets back one bit for each; a passage that
a third of all documents share costs one name per piece. The texts are shuffled once,
compressed.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from kpiworks.llm.arrays import mixed, text_bytes
from kpiworks.sources.tables import read_table

COVER, MODULUS = (0, 1, 3, 13, 32, 36, 43, 52), 57
PIECE_BYTES = 4 << 20
#: A stretch ends where its first suffix's name is divisible by this.
STRETCH = 64
_SAMPLED = np.isin(np.arange(MODULUS), COVER)
_BLOCK = 1 << 18
STATE = "bucket int, piece int, names binary, later binary"
RESULTS = StructType([StructField("kept", BinaryType()), StructField("n_bytes", LongType()),
                      StructField("n_removed", LongType()), StructField("n_spans", LongType())])


def triple(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The name of three names in a row."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += b
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h += c
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    return h


def names_of_27(data: np.ndarray) -> np.ndarray:
    """The name of the 27 bytes from each position on; positions near the end count zeros."""
    out = np.empty(len(data), np.uint64)
    padded = np.concatenate([data, np.zeros(26, np.uint8)])
    for at in range(0, len(data), _BLOCK):  # small enough for the processor's cache
        x = padded[at:at + _BLOCK + 26].astype(np.uint64)
        x = x[:-2] | x[1:-1] << np.uint64(8) | x[2:] << np.uint64(16)
        x = triple(x[:-6], x[3:-3], x[6:])
        out[at:at + _BLOCK] = triple(x[:-18], x[9:-9], x[18:])
    return out


def steps_of(size: int) -> list[int]:
    """Where names of 27 bytes lie that together span ``size`` bytes; an odd number of them."""
    steps = np.linspace(0, size - 27, max(-(-size // 27), 2)).astype(int).tolist()
    return steps if len(steps) % 2 else [*steps, steps[-1]]


def longer(names: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Names of ``size`` bytes (27 or more) from positions ``at`` on, from names of 27 bytes."""
    out = np.empty(len(at), np.uint64)
    first, *rest = steps_of(size)
    for begin in range(0, len(at), _BLOCK):
        some = at[begin:begin + _BLOCK]
        h = names[some + first]
        for left, right in zip(rest[::2], rest[1::2]):
            h = triple(h, names[some + left], names[some + right])
        out[begin:begin + _BLOCK] = h
    return out


def all_longer(names: np.ndarray, size: int) -> np.ndarray:
    """Names of ``size`` bytes from every position on; 0 where fewer are left."""
    out = np.zeros(len(names), np.uint64)
    first, *rest = steps_of(size)
    end = max(len(names) - size + 1, 0)
    for at in range(0, end, _BLOCK):
        to = min(at + _BLOCK, end)
        h = names[at + first:to + first]
        for left, right in zip(rest[::2], rest[1::2]):
            h = triple(h, names[at + left:to + left], names[at + right:to + right])
        out[at:to] = h
    return out


class SortedNames:
    """The different names of a piece in order, cut into ranges by their highest bits."""

    def __init__(self, names: np.ndarray, bits: int, track: bool = True) -> None:
        order = np.argsort(names) if track else None
        keys = names[order] if track else np.sort(names)
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        self.keys = keys[new]
        if track:
            begin = np.flatnonzero(new)
            self.back = np.empty(len(keys), np.int32)
            self.back[order] = np.cumsum(new, dtype=np.int32) - 1
            self.first = np.minimum.reduceat(order, begin) if len(keys) else order
            self.times = np.diff(np.append(begin, len(keys)))
        self.edges = np.searchsorted(self.keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1)) if bits \
            else np.array([0, len(self.keys)])

    def rows(self, piece: int, width: int, first: int = 0) -> tuple[list, list, list]:
        """For each range its number (from ``first`` on), the piece and the lowest ``width`` bytes of
        its names."""
        raw = self.keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width]
        some = np.flatnonzero(np.diff(self.edges))
        return ((some + first).tolist(), [piece] * len(some), [raw[self.edges[b]:self.edges[b + 1]].tobytes() for b in some])

    def flags(self, answers: dict[int, bytes], first: int = 0) -> np.ndarray:
        """The bits that the ranges sent back, one for each name."""
        out = np.zeros(len(self.keys), bool)
        for b in np.flatnonzero(np.diff(self.edges)).tolist():
            part = slice(self.edges[b], self.edges[b + 1])
            out[part] = np.unpackbits(np.frombuffer(answers[first + b], np.uint8), count=part.stop - part.start)
        return out


def narrowed(names: np.ndarray, bits: int) -> np.ndarray:
    """Names with 40 bits besides those that choose the range: enough to rule passages out."""
    low = names & np.uint64((1 << 40) - 1)
    return low | names >> np.uint64(64 - bits) << np.uint64(64 - bits) if bits else low


class PieceOfCorpus:
    """The documents of one piece and the names of their suffixes."""

    def __init__(self, rows: pa.Table, text: str, length: int) -> None:
        self.data, self.offs = text_bytes(rows[text].combine_chunks())
        self.length = length
        self.names = names_of_27(self.data)

    def cover(self, bits: int, track: bool) -> tuple[SortedNames, SortedNames]:
        """Names of the sampled suffixes and of the stretches."""
        n, span = np.diff(self.offs), self.length - MODULUS + 1
        place = np.flatnonzero(np.resize(_SAMPLED, max(n.max(initial=0), 1)))
        counts = np.searchsorted(place, np.maximum(n - span + 1, 0))
        self.sampled = np.concatenate([place[:c] + at for c, at in zip(counts, self.offs)] or [place[:0]])
        edge = np.zeros(len(self.data) + 1, np.int8)
        long = n >= self.length
        edge[self.offs[:-1][long]] += 1
        edge[self.offs[1:][long] - self.length + 1] -= 1
        self.whole = np.cumsum(edge[:-1], dtype=np.int8) > 0
        suffixes = all_longer(self.names, self.length)
        suffixes[~self.whole] = 0
        cut = (suffixes & np.uint64(STRETCH - 1)) == 0
        cut &= self.whole
        cut[self.offs[:-1][long]] = True
        self.stretch = np.flatnonzero(cut)
        sums = mixed(np.add.reduceat(suffixes, self.stretch)) if len(self.stretch) else suffixes[:0]
        return (SortedNames(narrowed(longer(self.names, self.sampled, span), bits), bits, track),
                SortedNames(sums, bits, track))

    def unsettled(self, cover: SortedNames, elsewhere: np.ndarray, stretches: SortedNames,
                  earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where suffixes begin that repeat for certain, and where those that need a comparison of
        their own."""
        n, back = len(self.data), stretches.back
        hit = self.sampled[(elsewhere | (cover.times > 1))[cover.back]]
        edge = np.zeros(n + 1, np.int32)
        edge[hit + 1] -= 1
        edge += np.bincount(np.maximum(hit - MODULUS + 1, 0), minlength=n + 1).astype(np.int32)
        open_ = (np.cumsum(edge[:-1], dtype=np.int32) > 0) & self.whole
        repeats = np.zeros(n, bool)
        if len(back):
            copied = earlier[back] | (stretches.first[back] != np.arange(len(back)))
            repeats[self.stretch[0]:] = np.repeat(copied, np.diff(np.append(self.stretch, n)))
        repeats &= self.whole
        return repeats, open_ & ~repeats

    def suffixes(self, rest: np.ndarray, bits: int) -> SortedNames:
        """Names of the suffixes that begin at the true places of ``rest``."""
        return SortedNames(longer(self.names, np.flatnonzero(rest), self.length), bits)

    def removed(self, repeats: np.ndarray, rest: np.ndarray, order: SortedNames, earlier: np.ndarray) -> np.ndarray:
        """Whether each byte lies in a repeated passage."""
        at = np.flatnonzero(rest)
        repeats[at] = earlier[order.back] | (order.first[order.back] != np.arange(len(at)))
        edge = np.zeros(len(self.data) + 1, np.int32)
        at = np.flatnonzero(repeats)
        edge[at] += 1
        edge[at + self.length] -= 1
        return np.cumsum(edge[:-1], dtype=np.int32) > 0


def compare_neighbours(rows: pa.Table, widths: list[int], ranges: int) -> pa.Table:
    """Sort one range of names from all pieces; for each piece, which of its names others have, and
    which an earlier piece has. ``widths`` has the bytes of a name for each run of ``ranges``."""
    rows, bucket = rows.sort_by("piece"), rows["bucket"][0].as_py()
    if bucket < 0:
        return rows
    width = widths[bucket // ranges]
    raw = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, width) for x in rows["names"].combine_chunks()]
    keys = np.zeros((sum(map(len, raw)), 8), np.uint8)
    keys[:, :width] = np.concatenate(raw)
    keys = keys.view("<u8")[:, 0]
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order] = same[:-1]
    elsewhere[order] = same[:-1] | same[1:]
    ends = np.cumsum([len(r) for r in raw])
    packed = [[np.packbits(x).tobytes() for x in np.split(flags, ends[:-1])] for flags in (elsewhere, earlier)]
    return pa.table({"bucket": rows["bucket"], "piece": rows["piece"], "names": pa.array(packed[0], pa.binary()),
                     "later": pa.array(packed[1], pa.binary())})


def answers(rows: pa.Table) -> tuple[dict[int, bytes], dict[int, bytes]]:
    """What came back for a piece, by range; negative numbers are the piece's own notes."""
    bucket = rows["bucket"].to_pylist()
    return dict(zip(bucket, rows["names"].to_pylist())), dict(zip(bucket, rows["later"].to_pylist()))


def table_of(bucket: list, piece: list, names: list, later: list) -> pa.Table:
    return pa.table({"bucket": pa.array(bucket, pa.int32()), "piece": pa.array(piece, pa.int32()),
                     "names": pa.array(names, pa.binary()), "later": pa.array(later, pa.binary())})


def piece_edges(docs: DataFrame, key: str, text: str, n: int, piece_bytes: int) -> np.ndarray:
    """Keys that part ``docs`` into up to ``n`` runs of about equally many bytes of text. A key counts
    once for every 64th of a piece its text fills; a hash of the key rounds the rest up or down."""
    if n < 2:
        return np.zeros(0)
    filled = F.octet_length(text) * 64 / piece_bytes + F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
    marks = docs.select(F.explode(F.array_repeat(F.coalesce(key, F.lit(0)), F.floor(filled).cast("int"))).alias("mark"))
    return np.unique(marks.approxQuantile("mark", [i / n for i in range(1, n)], 0.1 / n))


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text",
                   characters: bool = False, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of each text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document
    with a smaller key, or further up in its own. Strings are judged on the texts as given and lie
    within one text. With ``characters``, a character of several bytes stays unless all of them go.
    NULL and empty texts keep nothing and lose nothing. Keys are whole numbers; rows with equal
    keys are taken in the order of their texts. Other columns pass through, but for those named like
    one of the four results, which the result replaces. A task's memory grows with ``piece_bytes``, the bytes
    of text that it sorts at a time; the result does not depend on it. Two different strings are taken for equal with a
    chance of one in 2**64 for each pair compared."""
    if length < MODULUS + 27:
        raise ValueError(f"length must be {MODULUS + 27} or more")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-total // piece_bytes))
    bits = min(16, max(0, (n - 1).bit_length()))
    ranges, width = 1 << bits, 8 - bits // 8  # the highest bits of a name are its range's number
    edges = piece_edges(docs, key, text, n, piece_bytes)
    given = docs.columns
    names = [f"c{i}" for i in range(len(given))]  # so that no column of docs clashes with those added here
    key, text, part = names[given.index(key)], names[given.index(text)], "piece"
    docs = docs.toDF(*names)

    def place(batches):
        for b in batches:
            keys = b.column(names.index(key)).fill_null(0).to_numpy(zero_copy_only=False)
            columns = dict(zip(names, b.columns))
            columns[text] = pa.array([x and zlib.compress(x.encode(), 1) for x in columns[text].to_pylist()], pa.binary())
            columns[part] = pa.array(np.searchsorted(edges, keys, "right").astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    packed = StructType([StructField(f.name, BinaryType() if f.name == text else f.dataType) for f in docs.schema])
    pieces = docs.mapInArrow(place, packed.add(part, IntegerType())).repartition(n, part)

    def read(rows: pa.Table) -> tuple[pa.Table, PieceOfCorpus]:
        whole = pa.array([x and zlib.decompress(x).decode() for x in rows[text].to_pylist()], pa.string())
        rows = rows.set_column(names.index(text), text, whole).sort_by([(key, "ascending"), (text, "ascending")])
        return rows, PieceOfCorpus(rows, text, length)

    def cover_names(rows: pa.Table) -> pa.Table:
        own, number = read(rows)[1], rows[part][0].as_py()
        cover, stretches = own.cover(bits, False)
        bucket, piece, names_ = map(list.__add__, cover.rows(number, 5), stretches.rows(number, width, ranges))
        return table_of(bucket, piece, names_, [None] * len(bucket))

    def other_names(rows: pa.Table, back: pa.Table) -> pa.Table:
        own, number = read(rows)[1], rows[part][0].as_py()
        cover, stretches = own.cover(bits, True)
        elsewhere, earlier = answers(back)
        repeats, rest = own.unsettled(cover, cover.flags(elsewhere), stretches, stretches.flags(earlier, ranges))
        bucket, piece, names_ = own.suffixes(rest, bits).rows(number, width)
        notes = [np.packbits(x).tobytes() for x in (repeats, rest)]  # for the last step
        return table_of([*bucket, -1 - number], [*piece, number], [*names_, notes[0]], [None] * len(bucket) + [notes[1]])

    def keep(rows: pa.Table, back: pa.Table) -> pa.Table:
        number = rows[part][0].as_py()
        rows, own = read(rows)
        notes, earlier = answers(back)
        repeats, rest = (np.unpackbits(np.frombuffer(x.pop(-1 - number), np.uint8), count=len(own.data)).astype(bool)
                         for x in (notes, earlier))
        order = own.suffixes(rest, bits)
        gone = own.removed(repeats, rest, order, order.flags(earlier))
        if characters and len(gone):
            lead = np.flatnonzero((own.data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(np.append(lead, len(gone))))
        kept, n_removed, n_spans = [], [], []
        for lo, hi in zip(own.offs[:-1], own.offs[1:]):
            g = gone[lo:hi]
            kept.append(own.data[lo:hi][~g].tobytes())
            n_removed.append(int(g.sum()))
            n_spans.append(int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()))
        out = rows.drop_columns([part])
        for name, values, kind in (("kept", kept, pa.binary()), ("n_bytes", np.diff(own.offs), pa.int64()),
                                   ("n_removed", n_removed, pa.int64()), ("n_spans", n_spans, pa.int64())):
            out = out.append_column(name, pa.array(values, kind))
        return out

    def sorted_names(rows: DataFrame, *widths: int) -> DataFrame:
        return rows.groupBy("bucket").applyInArrow(lambda t: compare_neighbours(t, widths, ranges), STATE)

    first = sorted_names(pieces.groupBy(part).applyInArrow(cover_names, STATE), 5, width)
    second = sorted_names(pieces.groupBy(part).cogroup(first.groupBy("piece")).applyInArrow(other_names, STATE), width)
    left = pieces.groupBy(part).cogroup(second.groupBy("piece")).applyInArrow(
        keep, StructType([*docs.schema.fields, *RESULTS.fields]))
    others = [F.col(c).alias(name) for c, name in zip(names, given) if name.lower() not in RESULTS.names]
    return left.select(*others, *RESULTS.names)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages of 100 bytes met before."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))

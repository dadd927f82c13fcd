"""Benchmark decontamination with a positional inverted index.

The index is kept by document, as search engines shard theirs: each task stores, for a few
megabytes of texts at a time, the positions of every word that a test item uses, sorted by word.
A test window is looked up from its rarest word: that word's positions, moved back by its place in
the window, are where the window could begin, and the lists of its other words are intersected
with them in order of their lengths. Matches are exact phrases; with ``slop`` also places where all
words of a window lie close together.

Test items are read in blocks of bounded size, each of which passes over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.arrays import owners, pieces, spans, text_bytes, word_fingerprints
from kpiworks.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 16 << 20
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def read_words(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words (A-Z count as a-z), and the index of each text's first one. Words
    are runs of ASCII letters and digits and of all other characters beyond ASCII."""
    inside = _WORD[data]
    starts, _ = spans(inside, offs)
    return word_fingerprints(data, inside, starts), owners(starts, offs)


@dataclass
class TestWindows:
    """Windows of test items as places in ``terms``, padded with -1, and the item of each."""

    terms: np.ndarray
    words: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> TestWindows:
        """All runs of ``size`` words; shorter texts are one window; empty ones have none."""
        words, first = read_words(*text_bytes(texts))
        terms, place = np.unique(words, return_inverse=True)
        rows, items = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
        for i, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
            if hi - lo >= size:
                rows.append(np.lib.stride_tricks.sliding_window_view(place[lo:hi], size))
            elif hi > lo:
                rows.append(np.concatenate([place[lo:hi], np.full(size - hi + lo, -1)])[None])
            items.append(np.full(max(hi - lo - size + 1, int(hi > lo)), i))
        return cls(terms, np.concatenate(rows), np.concatenate(items))


class PostingLists:
    """Positions of the test words in some texts, sorted by word and place."""

    def __init__(self, terms: np.ndarray, words: np.ndarray, first: np.ndarray) -> None:
        self.n = len(words)
        at = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
        place = np.flatnonzero(terms[at] == words) if len(terms) else np.zeros(0, np.int64)
        order = np.argsort(at[place], kind="stable")
        self.term, self.place = at[place][order], place[order]
        self.begin = np.searchsorted(self.term, np.arange(len(terms) + 1))
        self.length = np.diff(self.begin)
        self.key = self.term * (self.n + 1) + self.place
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))

    def holds(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word has a position from ``low`` to ``high``."""
        base = term * (self.n + 1)
        at = np.searchsorted(self.key, base + np.clip(low, 0, self.n))
        some = at < len(self.key)
        return some & (self.key[np.minimum(at, len(self.key) - 1)] <= base + np.clip(high, -1, self.n))

    def search(self, windows: TestWindows, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the places where they begin. Each window starts from its rarest word."""
        size = windows.words.shape[1]
        used = windows.words >= 0
        length = np.where(used, self.length[windows.words], self.n + 1)
        able = np.flatnonzero((length > 0).all(1))
        if not len(able) or not len(self.key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.argsort(length[able], 1, kind="stable")
        rarest = order[:, 0]
        term = windows.words[able, rarest]
        n = self.length[term]
        which = np.repeat(np.arange(len(able)), n)
        step = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        begin = self.place[self.begin[term][which] + step] - rarest[which]
        words = used.sum(1)[able]
        fits = (begin >= 0) & (begin + words[which] <= self.n)
        which, begin = which[fits], begin[fits]
        fits = self.text[begin] == self.text[begin + words[which] - 1]
        which, begin = which[fits], begin[fits]
        for k in range(1, size):
            column = order[which, k]
            term = windows.words[able[which], column]
            low = begin + column
            fits = (term < 0) | self.holds(np.maximum(term, 0), np.where(slop, begin - slop, low),
                                           np.where(slop, begin + words[which] - 1 + slop, low))
            which, begin = which[fits], begin[fits]
        return able[which], begin


def find_matches(docs: DataFrame, items: pa.Table, key: str = "doc_id", size: int = WINDOW,
                 slop: int = 0) -> DataFrame:
    """Per row of ``docs``: its key, ``n_words``, the ``hits`` (places of the words within an exact
    match), the ``items`` with an exact match and, with ``slop``, those whose words lie within a
    window's length and ``slop`` words around it. ``items``: a table of names and texts."""
    kind = docs.schema[key].dataType.simpleString()
    names = np.array([str(x) for x in items.column(0).to_pylist()], object)
    shared = docs.sparkSession.sparkContext.broadcast(TestWindows.of(items.column(1).combine_chunks(), size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        length = (windows.words >= 0).sum(1)
        for piece in pieces(batches):
            words, first = read_words(piece.data, piece.offs)
            index = PostingLists(windows.terms, words, first)
            n = piece.rows.num_rows
            which, begin = index.search(windows)
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + length[which], -1)
            hit = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
            hits, found, near = [[] for _ in range(n)], [[] for _ in range(n)], [[] for _ in range(n)]
            for row in np.unique(index.text[hit]) if len(hit) else ():
                lo, hi = np.searchsorted(hit, first[row:row + 2])
                hits[row] = hit[lo:hi] - first[row]
            exact = (found, which, begin)
            for into, w, b in (exact, (near, *index.search(windows, slop))) if slop else (exact,):
                for row, item in np.unique(np.stack([index.text[b], windows.item[w]], 1), axis=0) if len(b) else ():
                    into[row].append(names[item])
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column(0), pa.array(np.diff(first)), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(found, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))],
                names=[key, "n_words", "hits", "items", "near_items"])

    return docs.select(key, "text").mapInArrow(
        run, f"{key} {kind}, n_words bigint, hits array<bigint>, items array<string>, near_items array<string>")


def item_blocks(benchmark: DataFrame, item: str = "item_id", limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The items in blocks of about ``limit`` bytes of text, one on the driver at a time; one empty
    block if there are none."""
    rows = benchmark.select(F.col(item).cast("string").alias("name"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // limit + 1
    for k in range(n):
        yield rows.filter(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == k).toArrow()


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", share: float = 0.05,
                       slop: int = 0) -> DataFrame:
    """Per row of ``docs``: its key, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` (at least
    ``share`` of the words lie in windows of 13 words of a test item, or in a whole shorter item).

    NULL and empty texts have no words and are clean; NULL and empty items match nothing; items
    with equal names count once. With several blocks of items a document's rows are joined by its
    key, which must then be unique."""
    found = None
    for block in item_blocks(benchmark):
        part = find_matches(docs, block, key, slop=slop)
        found = part if found is None else found.unionAll(part)
        blocks = 1 if found is part else blocks + 1
    if blocks > 1:
        found = found.groupBy(key).agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
            F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("near_items")).alias("near_items"))
    n_hit = F.size(F.array_distinct("hits")).cast("bigint")
    return found.select(
        key, "n_words", n_hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
        ((n_hit > 0) & (n_hit * (1 / share) >= F.col("n_words"))).alias("contaminated"), "near_items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every text of ``documents`` repeats items of ``benchmark``."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

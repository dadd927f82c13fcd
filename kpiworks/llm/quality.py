"""Quality rules judged by an isolation forest.

Rule statistics of each text (length, symbols, repeated lines and word runs) are counted once and
stored. An isolation forest isolates each text's statistics by random splits: the shorter the
path, the rarer the text. The path length from which a text is kept is calibrated on all labelled
rows. Texts that fail the plain base rule are rejected whatever the forest says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.arrays import EXACT, owners, pieces, spans, sum_by_text, windows, word_fingerprints
from kpiworks.llm.storage import stored
from kpiworks.sources.tables import read_table

#: Rows that the forest's trees draw from, trees, and rows of each tree.
FOREST_ROWS, TREES, TREE_ROWS = 25_600, 100, 256
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_SYMBOL = np.array([chr(b) in "#*$%&|<>" for b in range(256)])


def groups_of_equals(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether an equal key of its row came before it, and whether any other
    entry of its row is equal."""
    order = np.lexsort((np.arange(len(keys)), keys, row))
    k, r = keys[order], row[order]
    same = np.zeros(len(k) + 1, bool)
    same[1:-1] = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    before, any_ = np.zeros(len(k), bool), np.zeros(len(k), bool)
    before[order] = same[:-1]
    any_[order] = same[:-1] | same[1:]
    return before, any_


def count_statistics(data: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """``STATISTICS`` of each text, a row each. Words are runs without ASCII white space; lines are
    what line feeds part."""
    n = len(offs) - 1
    inside = _WORD[data]
    starts, ends = spans(inside, offs)
    first = owners(starts, offs)
    at = lambda flags: sum_by_text(flags, offs)
    out = np.zeros((n, len(STATISTICS)), np.int64)
    out[:, 0] = np.diff(first)
    out[:, 1] = at(inside & ((data & 0xC0) != 0x80))
    out[:, 2] = at(_SYMBOL[data])
    in_line = data != 10
    line_starts, line_ends = spans(in_line, offs)
    if len(line_starts):
        filled = np.concatenate([[0], np.cumsum(inside)])
        keep = filled[line_ends] > filled[line_starts]
        key = word_fingerprints(data, in_line, line_starts, EXACT)[keep]
        row = np.searchsorted(offs, line_starts[keep], "right") - 1
        out[:, 3] = np.bincount(row[groups_of_equals(key, row)[0]], minlength=n)
    key, begin = windows(word_fingerprints(data, inside, starts, EXACT), first, 3)
    if len(begin):
        row = np.searchsorted(first, begin, "right") - 1
        hit = begin[groups_of_equals(key, row)[1]]
        covered = np.zeros(len(starts), bool)
        for k in range(3):
            covered[hit + k] = True
        out[:, 4] = sum_by_text(covered, first)
    return out


def rule_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``STATISTICS`` per row of ``docs``; NULL texts have no words."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = count_statistics(piece.data, piece.offs)
            yield pa.RecordBatch.from_arrays([piece.rows.column(0), *map(pa.array, found.T)],
                                             names=[key, *STATISTICS])

    return docs.select(key, "text").mapInArrow(run, ", ".join([f"{key} {kind}", *(f"{s} bigint" for s in STATISTICS)]))


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest splits: mean word length, symbols and repetitions relative to length."""
    n, chars, symbols, lines, repeats = counts.T.astype(float)
    n = np.maximum(n, 1)
    return np.stack([chars / n, np.minimum(symbols / n, 1), np.minimum(lines / 8, 1), repeats / n], 1)


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over ``n`` points isolates one."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Trees of random splits, each over a few rows; a tree is arrays of columns, cuts, children
    and path lengths."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, size: int = TREE_ROWS, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.trees = [self.grow(rows[rng.choice(len(rows), min(size, len(rows)), False)], rng)
                      for _ in range(trees)] if len(rows) else []
        self.usual = float(expected_path(min(size, len(rows)))) or 1.0

    @staticmethod
    def grow(rows: np.ndarray, rng) -> tuple[np.ndarray, ...]:
        column, cut, left, depth = [], [], [], []
        limit = int(np.ceil(np.log2(max(len(rows), 2)))) + 4
        waiting = [(rows, 0)]
        for own, level in waiting:  # children are appended, two in a row
            wide = np.flatnonzero(own.max(0) > own.min(0))
            if level >= limit or not len(wide):
                column.append(-1), cut.append(0.0), left.append(0)
                depth.append(level + float(expected_path(len(own))))
                continue
            c = rng.choice(wide)
            at = rng.uniform(own[:, c].min(), own[:, c].max())
            column.append(c), cut.append(at), left.append(len(waiting)), depth.append(0.0)
            waiting += [(own[own[:, c] <= at], level + 1), (own[own[:, c] > at], level + 1)]
        return tuple(map(np.array, (column, cut, left, depth)))

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1: the shorter a row's mean path, the higher."""
        total = np.zeros(len(rows))
        for column, cut, left, depth in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (moving := np.flatnonzero(column[at] >= 0)).size:
                node = at[moving]
                at[moving] = left[node] + (rows[moving, column[node]] > cut[node])
            total += depth[at]
        return 2.0 ** (-total / max(len(self.trees), 1) / self.usual)


def calibrated_cut(bins: np.ndarray, good: np.ndarray, bad: np.ndarray, cost: float) -> float:
    """The anomaly up to which texts are kept: the one with the fewest errors on labelled rows, a
    lost good text counting as ``cost`` kept bad ones. Without labels, all are kept."""
    if not good.sum() or not bad.sum():
        return 1.0
    order = np.argsort(bins)
    errors = cost * (good.sum() - np.cumsum(good[order])) + np.cumsum(bad[order])
    return float(bins[order][errors.argmin()])


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", cost: float = 2.0) -> DataFrame:
    """Per row: its key, ``STATISTICS``, ``base_failed``, ``kept`` and ``anomaly``.

    The base rule fails texts of fewer than 50 words, empty and NULL ones too, and texts more than
    half of whose words lie in repeated runs of three. ``labels`` (key and quality, 0 or 1) may be
    empty; then only the base rule rejects. Repeated rows each get a row."""
    counts = stored(rule_statistics(docs, key), "rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counts.filter(~failed)
    drawn = rows.orderBy(F.xxhash64(key)).limit(FOREST_ROWS).select(STATISTICS).toArrow()
    forest = IsolationForest(features(np.stack([drawn[s].to_numpy() for s in STATISTICS], 1)))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = shared.value.anomaly(features(np.stack([b.column(s).to_numpy() for s in STATISTICS], 1)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.round(found, 3))], names=[*b.schema.names, "anomaly"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    judged = stored(counts.mapInArrow(run, schema + ", anomaly double"), "anomalies")
    known = (judged.filter(~failed).join(labels.select(key, "quality").dropDuplicates([key]), key)
             .groupBy("anomaly").agg(F.count_if(F.col("quality") == 1).alias("good"),
                                     F.count_if(F.col("quality") == 0).alias("bad")).toArrow())
    cut = calibrated_cut(*(known[c].to_numpy() for c in ("anomaly", "good", "bad")), cost)
    return judged.select(key, *STATISTICS, failed.alias("base_failed"),
                         (~failed & (F.col("anomaly") <= cut)).alias("kept"), "anomaly")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every text of ``documents``."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

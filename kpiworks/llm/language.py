"""Language identification with character language models.

For each language an interpolated Kneser-Ney model of four characters is counted over all its
training texts. Characters are lower-cased letters; everything else counts as one space. The
log-probabilities of all languages lie beside one sorted array of packed characters, so one
binary search per character scores every language. A text gets the language with the lowest
cross-entropy per character. A text whose cross-entropy is above what training texts show is
marked as unlike all learned languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.arrays import pieces, text_bytes
from kpiworks.llm.storage import stored
from kpiworks.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
#: How much sharper than the cross-entropies the scores may be; the training texts decide.
SHARPNESS = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)
_LETTERS: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _LETTERS[0]


def packed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of four characters packed into 64 bits, the row each belongs to, and the number of
    letters per row. Every text begins and ends with a space."""
    data, offs = text_bytes(pc.utf8_lower(texts))
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offs]
    is_letter = letters()[points] if len(points) else np.zeros(0, bool)
    row = np.repeat(np.arange(len(texts)), np.diff(begins))
    n_letters = np.bincount(row[is_letter], minlength=len(texts))
    char = np.where(is_letter, points & 0xFFFF, 32).astype(np.uint64)
    keep = np.ones(len(char), bool)
    keep[1:] = is_letter[1:] | is_letter[:-1] | (row[1:] != row[:-1])
    char, row = char[keep], row[keep]
    edge = np.arange(len(texts))
    at = np.searchsorted(row, edge)
    char, row = np.insert(char, at, 32), np.insert(row, at, edge)
    at = np.searchsorted(row, edge, "right")
    char, row = np.insert(char, at, 32), np.insert(row, at, edge)
    n = len(char) - ORDER + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), n_letters
    gram = np.zeros(n, np.uint64)
    for k in range(ORDER):
        gram = gram << np.uint64(16) | char[k:n + k]
    inside = row[:n] == row[ORDER - 1:]
    return gram[inside], row[:n][inside], n_letters


def looked_up(keys: np.ndarray, values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Values of sorted keys; 0 for other keys."""
    if not len(keys):
        return np.zeros(len(at))
    i = np.minimum(np.searchsorted(keys, at), len(keys) - 1)
    return np.where(keys[i] == at, values[i], 0)


class KneserNey:
    """One language's interpolated model. Below the highest order a run counts once for each
    character seen before it."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(grams)
        self.tables = {}
        keys, n = grams[order], counts[order].astype(float)
        for k in range(ORDER, 0, -1):
            history, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            self.tables[k] = (keys, n, history, np.bincount(at, n, len(history)),
                              np.bincount(at, minlength=len(history)).astype(float))
            if k > 1:
                keys, n = np.unique(keys & np.uint64((1 << 16 * (k - 1)) - 1), return_counts=True)
                n = n.astype(float)

    def probability(self, grams: np.ndarray, k: int = ORDER) -> np.ndarray:
        """Of the last character of each run after those before it."""
        if k == 0:
            return np.full(len(grams), 1 / 4096)
        keys, counts, history, total, kinds = self.tables[k]
        before = grams >> np.uint64(16)
        lower = self.probability(grams & np.uint64((1 << 16 * (k - 1)) - 1), k - 1)
        n = looked_up(history, total, before)
        some = np.maximum(n, 1)
        own = np.maximum(looked_up(keys, counts, grams) - DISCOUNT, 0) / some
        return np.where(n > 0, own + DISCOUNT * looked_up(history, kinds, before) / some * lower, lower)


@dataclass
class LanguageModels:
    """The models of all languages, and how scores are calibrated."""

    names: list[str]
    models: list[KneserNey]
    grams: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    table: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    sharpness: float = 20.0
    unlike: float = float("inf")

    def __post_init__(self) -> None:
        self.grams = np.unique(np.concatenate([m.tables[ORDER][0] for m in self.models]))
        self.table = self.logs(self.grams)

    def logs(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([np.log(m.probability(grams)) for m in self.models], 1).astype(np.float32)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language; letters per text."""
        grams, row, n_letters = packed_grams(texts)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        new = self.grams[at] != grams
        total = np.zeros((len(texts), len(self.names)))
        rare, back = np.unique(grams[new], return_inverse=True)
        other = self.logs(rare)
        begins = np.searchsorted(row, np.arange(len(texts)))
        for k in range(len(self.names)):
            log = self.table[at, k]
            log[new] = other[back, k]
            total[:, k] = np.add.reduceat(log, begins, dtype=np.float64) if len(log) else 0
        return -total / np.maximum(np.bincount(row, minlength=len(texts)), 1)[:, None], n_letters

    def likelihoods(self, entropies: np.ndarray, sharpness: float) -> np.ndarray:
        x = np.exp(-sharpness * (entropies - entropies.min(1, keepdims=True)))
        return x / x.sum(1, keepdims=True)


def count_grams(training: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each run of four characters occurs in each language's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts):
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for piece in pieces(batches, text):
            grams, row, _ = packed_grams(piece.rows.column(0))
            names, code = np.unique(np.array(piece.rows.column(1).to_pylist(), object), return_inverse=True)
            for k, name in enumerate(names):
                parts = held.setdefault(name, [])
                parts.append(np.unique(grams[code[row] == k], return_counts=True))
                if len(parts) >= 16:
                    held[name] = [merged(parts)]
        for name, parts in held.items():
            keys, n = merged(parts)
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys[part])), pa.array(keys[part].view(np.int64)), pa.array(n[part])],
                    names=["lang", "gram", "n"])

    found = training.select(text, lang).mapInArrow(run, "lang string, gram bigint, n bigint")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def calibrate(rows: DataFrame, models: LanguageModels, text: str) -> None:
    """Set the sharpness under which the texts of ``rows`` (text and language) most likely have their languages, and
    the cross-entropy above which a text is unlike them. Every text with a letter counts."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, 2 << 20):
            entropies, n_letters = shared.value.entropies(piece.rows.column(0))
            truth = np.array([shared.value.names.index(x) for x in piece.rows.column(1).to_pylist()], int)
            entropies, own = entropies[n_letters > 0], (np.arange(np.sum(n_letters > 0)), truth[n_letters > 0])
            losses = [-np.log(shared.value.likelihoods(entropies, x)[own] + 1e-9) for x in SHARPNESS]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (entropies[own], *losses)], names=names)

    names = ["own", *[f"loss_{k}" for k in range(len(SHARPNESS))]]
    found = stored(rows.mapInArrow(run, ", ".join(f"{c} double" for c in names)), "entropies")
    n, *losses = found.agg(F.count("own"), *[F.sum(c) for c in names[1:]]).first()
    if n:
        models.sharpness = SHARPNESS[int(np.argmin(losses))]
        below, part = divmod(0.999 * (n - 1), 1)
        highest = found.select("own").orderBy(F.desc("own")).limit(n - int(below))
        least = [r.own for r in highest.orderBy("own").limit(2).collect()]
        models.unlike = float(least[0] + part * (least[-1] - least[0])) * 1.1


def learn_languages(training: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels | None:
    """Models of every language that ``training`` names, counted over all its rows; None if there
    is none. Every run of four characters counts, however rare, as the discounts rest on the rare
    ones; so what the driver gathers grows with the number of different runs."""
    rows = training.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = count_grams(rows, text, lang)
    counts = stored(counts, "grams")
    kept = [(row["lang"], counts.filter(F.col("lang") == row["lang"]).select("gram", "n").toArrow())
            for row in counts.select("lang").distinct().collect()]
    if not kept:
        return None
    kept.sort(key=lambda x: x[0])
    models = LanguageModels([name for name, _ in kept], [
        KneserNey(t["gram"].to_numpy().view(np.uint64), t["n"].to_numpy()) for _, t in kept])
    calibrate(rows.select(text, lang), models, text)
    return models


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text",
             key: str = "doc_id") -> DataFrame:
    """Per row: its key, ``lang_pred``, ``score`` (the share of the chosen language among all) and
    ``unlike`` (true if the text resembles none of them).

    NULL texts and texts without a letter get ``und`` and score 0, as do all texts when nothing
    was learned. Equal cross-entropies go to the first language by name."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for piece in pieces(batches, text, 2 << 20):
            n = piece.rows.num_rows
            names, score, unlike = ["und"] * n, np.zeros(n), np.zeros(n, bool)
            if own is not None:
                entropies, n_letters = own.entropies(piece.rows.column(1))
                best = entropies.argmin(1)
                names = [own.names[b] if k else "und" for b, k in zip(best, n_letters)]
                score = np.where(n_letters > 0, own.likelihoods(entropies, own.sharpness).max(1), 0)
                unlike = (n_letters > 0) & (entropies.min(1) > own.unlike)
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column(0), pa.array(names), pa.array(score), pa.array(unlike)],
                names=[key, "lang_pred", "score", "unlike"])

    return docs.select(key, text).mapInArrow(run, f"{key} {kind}, lang_pred string, score double, unlike boolean")


def fold_of(key: str):
    """Which of four parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of ``documents``; a quarter of them (``held_out``) is not
    learned from."""
    docs = read_table(spark, data_dir, "documents")
    models = learn_languages(docs.filter(fold_of("doc_id") != 2))
    return identify(docs, models).select(
        "doc_id", (fold_of("doc_id") == 2).alias("held_out"), "lang_pred", "score", "unlike")

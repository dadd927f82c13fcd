"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target (the person addressed), negation, reported
speech, or other. Three transducers, composed into one machine, pass over each clause that holds
an insult or a threat: one marks what follows a negation, one what follows a reporting word, one
what is aimed at a target. The machine's output for the clause, not the word alone, is scored.

Insults are learned: word beginnings of four to eight bytes that labelled toxic texts have and
others lack. Short beginnings also catch inflected forms. How much each output counts, and
the step from a text's sum to a probability, are fitted to the same labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.arrays import owners, pieces, spans, text_bytes
from kpiworks.llm.language import fold_of
from kpiworks.llm.storage import stored
from kpiworks.sources.tables import read_table

# Word lists of the grammar, in English, German, French and Spanish.
TARGETS = "you your yourself u du dich dir dein ihr euch tu toi te vous votre tú ti vosotros usted"
NEGATIONS = "not never no without isn't aren't nicht kein keine nie pas jamais sans sin nunca"
REPORTS = "said says wrote called quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó"
THREATS = "kill hurt destroy murder strangle töten umbringen verletzen tuer détruire matar destruir"
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "I", "H", "T", "N", "R", "o"

#: Bounds of the labelled sample: texts of either label that are learned from.
SAMPLED_TOXIC, SAMPLED_OTHER = 8_000, 16_000
BEGINNINGS = (4, 5, 6, 8)
LEAST_TEXTS, KEPT_INSULTS = 8, 4_000
REACH = 3


class Transducer:
    """``step(state, symbol)`` gives the next state and the symbol passed on."""

    def __init__(self, start, step) -> None:
        self.start, self.step = start, step

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""

        def step(state, symbol):
            first, passed = self.step(state[0], symbol)
            second, out = other.step(state[1], passed)
            return (first, second), out

        return Transducer((self.start, other.start), step)


def after(trigger: str, mark: str, reach: int | None) -> Transducer:
    """Adds ``mark`` to insults and threats within ``reach`` symbols after ``trigger`` (None: to
    the end of the clause)."""

    def step(left, symbol):
        if symbol == trigger:
            return (reach if reach is not None else -1), symbol
        if left and symbol[0] in (INSULT, THREAT):
            return max(left - 1, -1) if left > 0 else left, symbol + mark
        return (left - 1 if left > 0 else left), symbol

    return Transducer(0, step)


#: Marks of the composed grammar: n negated, r reported, t aimed at a target.
GRAMMAR = after(NEGATION, "n", REACH).then(after(REPORT, "r", None)).then(after(TARGET, "t", None))
MARKED = [kind + n + r + t for kind in (INSULT, THREAT) for n in ("", "n") for r in ("", "r") for t in ("", "t")]


def clause_outputs(symbols: Iterable[str]) -> list[str]:
    """The marked insults and threats of one clause."""
    state, out = GRAMMAR.start, []
    for symbol in symbols:
        state, passed = GRAMMAR.step(state, symbol)
        if passed[0] in (INSULT, THREAT):
            out.append(passed)
    return out


def packed(word: str) -> int:
    """The first eight bytes of a word as a number."""
    return int.from_bytes(word.encode()[:8].ljust(8, b"\0"), "big")


@dataclass
class Words:
    """The words of some texts in order: their first eight bytes, the clause each is in, and the
    index of the first word of each text."""

    begins: np.ndarray
    clause: np.ndarray
    first: np.ndarray


_INSIDE = np.array([b >= 128 or chr(b).isalpha() or b == 39 for b in range(256)])
_ENDS = np.array([chr(b) in ".!?;\n" for b in range(256)])


def read_words(texts: pa.Array) -> Words:
    """Runs of letters, apostrophes and non-ASCII characters, lower-cased; clauses end at
    ``. ! ? ;`` and line ends."""
    data, offs = text_bytes(pc.utf8_lower(texts))
    starts, ends = spans(_INSIDE[data], offs)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    begins = np.zeros(len(starts), np.uint64)
    for k in range(8):
        byte = np.where(starts + k < ends, padded[starts + k], 0)
        begins = begins << np.uint64(8) | byte
    ended = np.cumsum(_ENDS[data]) if len(data) else np.zeros(0, np.int64)
    first = owners(starts, offs)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(begins, ended[starts] + row, first)


def shortened(begins: np.ndarray, size: int) -> np.ndarray:
    """Beginnings cut to ``size`` bytes, with the size in the last byte so that none is equal to
    a whole short word; words that are shorter keep only their own length."""
    if size == 8:
        return begins
    cut = begins >> np.uint64(8 * (8 - size)) << np.uint64(8 * (8 - size))
    return cut | np.uint64(255 if size < 8 else 0)


@dataclass
class ToxicGrammar:
    """Learned insults, the weight of each marked output, and the step to a probability."""

    insults: np.ndarray
    weights: dict[str, float]
    base: float = 0.0
    slope: float = 1.0

    def __post_init__(self) -> None:
        lists = ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
        known = {packed(w): s for s, words in lists for w in words.split()}
        self.words = np.array(sorted(known), np.uint64)
        self.symbols = np.array([known[w] for w in sorted(known)])

    def outputs(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Every marked insult or threat with the text it is in."""
        words = read_words(texts)
        if not len(words.begins):
            return np.zeros(0, np.int64), []
        insult = np.zeros(len(words.begins), bool)
        if len(self.insults):
            for size in BEGINNINGS:
                key = shortened(words.begins, size)
                at = np.minimum(np.searchsorted(self.insults, key), len(self.insults) - 1)
                insult |= self.insults[at] == key
        at = np.minimum(np.searchsorted(self.words, words.begins), len(self.words) - 1)
        listed = self.words[at] == words.begins
        hit = insult | listed & (self.symbols[at] == THREAT)
        clauses = np.unique(words.clause[hit])
        row, out = [], []
        for lo, hi in zip(np.searchsorted(words.clause, clauses), np.searchsorted(words.clause, clauses, "right")):
            symbols = np.where(insult[lo:hi], INSULT, np.where(listed[lo:hi], self.symbols[at[lo:hi]], OTHER))
            found = clause_outputs(symbols.tolist())
            out += found
            row += [int(np.searchsorted(words.first, lo, "right")) - 1] * len(found)
        return np.array(row, np.int64), out

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The summed weights of each text's outputs."""
        row, out = self.outputs(texts)
        return np.bincount(row, [self.weights.get(o, 0.0) for o in out], len(texts))[:len(texts)] if out \
            else np.zeros(len(texts))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text being toxic."""
        return 1 / (1 + np.exp(-(self.base + self.slope * np.clip(self.evidence(texts), -20, 20))))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> tuple[DataFrame, tuple[int, int]]:
    """Different texts with their label ``toxic``, at most ``SAMPLED_TOXIC`` and ``SAMPLED_OTHER`` of
    either, chosen by a hash of the text; and how many different toxic and other labelled texts
    there are in all. Only the chosen keys are broadcast."""
    known = labels.filter("toxic is not null").select(key, (F.col("toxic") == 1).cast("int").alias("toxic")).dropDuplicates([key])
    texts = docs.filter("text is not null").select(key, "text", F.xxhash64("text").alias("order"))
    labelled = stored(texts.select(key, "order").join(known, key).groupBy("order").agg(
        F.min(key).alias(key), F.max("toxic").alias("toxic")), "labelled")
    sizes = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    chosen = (labelled.filter("toxic = 1").orderBy("order").limit(SAMPLED_TOXIC)
              .unionAll(labelled.filter("toxic = 0").orderBy("order").limit(SAMPLED_OTHER)))
    return texts.join(F.broadcast(chosen), [key, "order"]).select(key, "text", "toxic"), (sizes[0], sizes[1])


def learn_grammar(sample: DataFrame, sizes: tuple[int, int] | None = None) -> ToxicGrammar:
    """Insults, weights and calibration from labelled texts (columns text and toxic). Equal texts
    count once. ``sizes`` says how many toxic and other texts the sample stands for, if more than
    it has: the probability is fitted to their shares, whatever the sample's own are."""
    sample = sample.filter("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = read_words(piece.rows.column(0))
            toxic = piece.rows.column(1).to_numpy(zero_copy_only=False) == 1
            row = np.repeat(np.arange(len(toxic)), np.diff(words.first))
            for size in BEGINNINGS:
                key = shortened(words.begins, size)
                order = np.lexsort((row, key))
                k, r = key[order], row[order]
                once = np.ones(len(k), bool)
                once[1:] = (k[1:] != k[:-1]) | (r[1:] != r[:-1])
                keys, at = np.unique(k[once], return_inverse=True)
                bad = np.bincount(at, toxic[r[once]], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(keys)) - bad)],
                    names=["word", "bad", "good"])

    counts = (sample.mapInArrow(count, "word bigint, bad bigint, good bigint").groupBy("word")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).filter(F.col("bad") >= LEAST_TEXTS))
    totals = sample.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    odds = (totals[0] + 1) / (totals[1] - totals[0] + 1)
    found = (counts.filter((F.col("bad") + 0.5) / (F.col("good") + 0.5) > 8 * odds)
             .orderBy(F.desc(F.col("bad") / (F.col("good") + 1)), "word").limit(KEPT_INSULTS).toArrow())
    grammar = ToxicGrammar(np.sort(found["word"].to_numpy().view(np.uint64)), {})

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            row, out = grammar.outputs(piece.rows.column(0))
            n = np.zeros((piece.rows.num_rows, len(MARKED)), np.int32)
            np.add.at(n, (row, [MARKED.index(o) for o in out]), 1)
            yield pa.RecordBatch.from_arrays([piece.rows.column(1), pa.array(list(n), pa.list_(pa.int32()))],
                                             names=["toxic", "outputs"])

    rows = (sample.mapInArrow(outputs, "toxic int, outputs array<int>").groupBy("toxic", "outputs")
            .agg(F.count("*").alias("n")).toArrow())
    if not rows.num_rows:
        return grammar
    toxic = (rows["toxic"].to_numpy() == 1).astype(float)
    n, times = np.array(rows["outputs"].to_pylist()), rows["n"].to_numpy()
    bad, good = (n > 0).T @ (times * toxic), (n > 0).T @ (times * (1 - toxic))
    grammar.weights = {m: float(np.log((b + 0.5) / (g + 0.5) / odds)) if b + g else 0.0
                       for m, b, g in zip(MARKED, bad, good)}
    x = np.clip(n @ np.array([grammar.weights[m] for m in MARKED]), -20, 20)
    if sizes:  # the weights above compare each label with itself, so its share does not touch them
        drawn = times @ toxic, times @ (1 - toxic)
        times = times * np.where(toxic == 1, sizes[0] / max(drawn[0], 1), sizes[1] / max(drawn[1], 1))
    at = np.zeros(2)
    for _ in range(50):  # Newton's steps with a small ridge
        p = 1 / (1 + np.exp(-(at[0] + at[1] * x)))
        design = np.stack([np.ones_like(x), x])
        slope = design @ (times * (toxic - p)) - 0.1 * at
        at += np.linalg.solve((design * (times * p * (1 - p))) @ design.T + 0.1 * np.eye(2), slope)
    grammar.base, grammar.slope = float(at[0]), float(at[1])
    return grammar


def score_toxicity(docs: DataFrame, grammar: ToxicGrammar, key: str = "doc_id", cut: float = 0.3) -> DataFrame:
    """Per row: its key, ``score`` and ``predicted`` (1 from ``cut`` on). NULL and empty texts have
    no clauses and get the base score; so do all texts if nothing was learned. Repeated rows each
    get theirs; columns other than the key and ``text`` are not read."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            score = shared.value.score(piece.rows.column(1))
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column(0), pa.array(score), pa.array((score >= cut).astype(np.int32))],
                names=[key, "score", "predicted"])

    return docs.select(key, "text").mapInArrow(run, f"{key} {kind}, score double, predicted int")


def grammar_from_tables(docs: DataFrame, labels: DataFrame) -> ToxicGrammar:
    """The grammar learned from labelled ``docs``, without the quarter held out for tests."""
    return learn_grammar(*labelled_sample(docs, labels.filter(fold_of("doc_id") != 2)))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every text of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    grammar = grammar_from_tables(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, grammar).select(
        "doc_id", (fold_of("doc_id") == 2).alias("held_out"), "score", "predicted")

"""Fingerprints of documents by consistent weighted sampling.

A text is a set of weighted terms: its words and its runs of five words, each counted as often as it
occurs, runs more heavily than words. For every sample a term draws two gamma variates and a uniform
one from its own hash, whatever text it stands in. They cut the scale of weights into steps, and the
term with the earliest arrival, given the step its weight lies on, becomes the text's sample. Two
texts agree in a sample with a probability equal to their generalised Jaccard similarity, the sum of
the smaller weights of all terms over the sum of the larger ones, so the share of equal samples
estimates it, with a standard error of at most 1 / (2 sqrt(samples)).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiworks.llm.arrays import PIECE_BYTES, mixed, owners, spans, text_bytes, windows, word_fingerprints

SAMPLES = 64
RUN = 5
#: The weight of one word where one run of words weighs 1.
WORD_WEIGHT = 1 / 8
CACHED_TERMS = 1 << 16
_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def _gamma_quantiles(n: int = 1 << 16) -> np.ndarray:
    """A gamma variate of shape 2 for each of ``n`` equally likely draws."""
    x = np.linspace(0, 30, 1 << 20)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_gamma_quantiles()).astype(np.float32)


def weighted_terms(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different terms of each text with the logarithms of their weights, and the text each belongs to, in
    order. A term is 48 bits of its fingerprint, of which the last tells runs from words."""
    inside = _WORD[data]
    starts, _ = spans(inside, offs)
    words, first = word_fingerprints(data, inside, starts), owners(starts, offs)
    runs, begin = windows(words, first, RUN)
    text = np.repeat(np.arange(len(offs) - 1, dtype=np.uint64), np.diff(first))
    low, one = np.uint64((1 << 48) - 2), np.uint64(1)
    keys = np.concatenate([text << np.uint64(48) | words & low, text[begin] << np.uint64(48) | runs & low | one])
    keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times, keys = np.diff(np.append(new, len(keys))), keys[new]
    weight = np.where(keys & one, 1.0, WORD_WEIGHT) * times
    return keys & (low | one), np.log(weight).astype(np.float32), (keys >> np.uint64(48)).astype(np.int64)


def arrivals(term: np.ndarray, log_weight: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """When each weighted term arrives in a sample, and the step that its weight lies on."""
    draw = term * np.uint64(0x9E3779B97F4A7C15 * (2 * sample + 1) & (1 << 64) - 1)
    draw ^= draw >> np.uint64(32)
    draw *= np.uint64(0xD6E8FEB86659FD93)
    three = draw.view(np.uint16).reshape(-1, 4)
    width, offset = _GAMMA.take(three[:, 3], mode="wrap"), three[:, 2] * np.float32(1 / 65536)
    step = np.floor(log_weight / width + offset)
    return _LOG_GAMMA.take(three[:, 1], mode="wrap") - width * (step - offset + np.float32(1)), step


def signatures(data: np.ndarray, offs: np.ndarray, samples: int) -> np.ndarray:
    """A row of samples for each of up to 65,536 texts; texts without words have zeros."""
    term, log_weight, text = weighted_terms(data, offs)
    out = np.zeros((len(offs) - 1, samples), np.uint32)
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(term) else np.zeros(0, np.int64)
    ends = np.append(begin[1:], len(term))
    lo = 0
    while lo < len(begin):
        # Some texts at a time, whose terms stay in the processor's cache.
        hi = max(lo + 1, int(np.searchsorted(ends, begin[lo] + CACHED_TERMS, "right")))
        here = slice(begin[lo], ends[hi - 1])
        terms, logs, edges, n = term[here], log_weight[here], begin[lo:hi] - begin[lo], (ends - begin)[lo:hi]
        for s in range(samples):
            arrival, step = arrivals(terms, logs, s)
            hit = np.flatnonzero(arrival == np.repeat(np.minimum.reduceat(arrival, edges), n))
            hit = hit[np.searchsorted(hit, edges)]  # the first one of a text, should two arrive at once
            out[text[begin[lo:hi]], s] = mixed(terms[hit] + (step[hit].astype(np.int64).view(np.uint64) << np.uint64(48)))
        lo = hi
    return out


def fingerprint(rows: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``rows`` with a signature, an array of ``samples`` integers, for each text column: ``columns`` gives the
    new column's name for each text column, which it replaces.

    Words are parted by ASCII white space; A-Z count as a-z. NULL texts and texts without words have zeros
    throughout and are thus like each other and nothing else. Equal texts have equal signatures in
    every run. Whole texts count, however long."""
    others = [c for c in rows.columns if c not in columns]
    added = list(columns.values())
    if len({*others, *added}) < len(others) + len(added):
        raise ValueError("a new column has the name of another one")
    frame = rows.select(*(F.col(f"`{c}`") for c in [*others, *columns]))
    schema = frame.select(*(F.col(f"`{c}`") for c in others), *(F.lit(None).cast("array<int>").alias(c) for c in added)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [batch.column(len(others) + i) for i in range(len(added))]
            total = sum(text_bytes(t)[1] for t in texts)
            lo = 0
            while lo < batch.num_rows:
                hi = max(lo + 1, int(np.searchsorted(total, total[lo] + len(texts) * PIECE_BYTES, "right")) - 1)
                # Equal texts of a piece are sampled once.
                piece = pa.concat_arrays([t.slice(lo, hi - lo).fill_null("") for t in texts]).dictionary_encode()
                found = signatures(*text_bytes(piece.dictionary), samples)[piece.indices.to_numpy()].view(np.int32)
                n = min(hi, batch.num_rows) - lo
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * samples), pa.array(part.ravel()))
                         for part in found.reshape(len(texts), n, samples)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(lo, n) for i in range(len(others))), *lists],
                                                 names=[*others, *added])
                lo += n

    return frame.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """The share of samples that two signatures have in common."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(signature: str) -> Column:
    """A signature as hexadecimal text, eight digits a sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")

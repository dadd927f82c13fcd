"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the split pattern into words. Each distinct word is turned into its bytes, and
ranked merges are folded over it: the adjacent pair with the lowest rank joins, the leftmost on
ties, until no pair has a rank. Words of one length are folded together, one merge a step in
each, with the ranks of token pairs in one sorted map. A task keeps the packed ids of the words
it has met in a bounded table, so frequent words cost one lookup. Decoding joins the tokens'
bytes.

The fold runs on numpy arrays within tasks; each text needs its own row only, so nothing is
shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from kpiworks.llm.arrays import pieces
from kpiworks.sources.tables import read_table

#: How the vocabularies cut a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.int32(2**31 - 1)
FOLDED_BYTES = 48
KEPT_WORDS = 400_000
ENCODED_SCHEMA = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a Base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes and decodes with one vocabulary; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks, self.split = ranks, regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        order = sorted(pairs)
        self.pairs = np.array([*order, 2**63 - 1], np.int64)
        self.merged = np.array([*(pairs[p] for p in order), NO_RANK], np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens joined; ``NO_RANK`` where they are no token."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], NO_RANK)

    def fold(self, words: list[bytes]) -> list[bytes]:
        """Packed ids (little-endian, 32 bits each) of words of one length."""
        out: list[bytes] = [b""] * len(words)
        ids = self.single[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        rank = self.rank_of(ids[:, :-1], ids[:, 1:])
        left = np.arange(len(words))
        while len(left):
            width = ids.shape[1]
            at = rank.argmin(1) if width > 1 else np.zeros(len(left), np.int64)
            best = rank[np.arange(len(left)), at] if width > 1 else np.full(len(left), NO_RANK)
            done = best == NO_RANK
            if done.any():
                packed, size = ids[done].astype("<u4").tobytes(), 4 * width
                for k, i in enumerate(left[done].tolist()):
                    out[i] = packed[k * size:(k + 1) * size]
                left, ids, rank, at, best = (x[~done] for x in (left, ids, rank, at, best))
            if not len(left):
                break
            row, column = np.arange(len(left)), np.arange(width - 1)
            ids = np.where(column <= at[:, None], ids[:, :-1], ids[:, 1:])
            ids[row, at] = best
            rank = np.where(column[:-1] < at[:, None], rank[:, :-1], rank[:, 1:])
            inner = np.flatnonzero(at > 0)
            rank[inner, at[inner] - 1] = self.rank_of(ids[inner, at[inner] - 1], ids[inner, at[inner]])
            inner = np.flatnonzero(at < width - 2)
            rank[inner, at[inner]] = self.rank_of(ids[inner, at[inner]], ids[inner, at[inner] + 1])
        return out

    def fold_long(self, word: bytes) -> bytes:
        """The same merges for one long word, with a heap of ranked pairs."""
        pieces_ = [word[i:i + 1] for i in range(len(word))]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        waiting = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(word):
                joined = pieces_[i] + pieces_[after[i]]
                if (rank := self.ranks.get(joined)) is not None:
                    heapq.heappush(waiting, (rank, i, joined))

        for i in range(len(word)):
            offer(i)
        while waiting:
            _, i, joined = heapq.heappop(waiting)
            if pieces_[i] is None or after[i] >= len(word) or pieces_[i] + pieces_[after[i]] != joined:
                continue
            gone = after[i]
            pieces_[i], pieces_[gone], after[i] = joined, None, after[gone]
            if after[i] < len(word):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[p] for p in pieces_ if p is not None], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode the words not yet known."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[word] = whole.to_bytes(4, "little")
            elif len(raw) > FOLDED_BYTES:
                self.known[word] = self.fold_long(raw)
            else:
                by_length.setdefault(len(raw), []).append((word, raw))
        for same in by_length.values():
            names, raws = zip(*same)
            self.known.update(zip(names, self.fold(list(raws))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        cut = [self.split.findall(t) for t in texts]
        words = set().union(*cut) if cut else set()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self.learn(words - self.known.keys())
        for found in cut:
            yield b"".join(map(self.known.__getitem__, found))

    def decode(self, packed: bytes) -> bytes:
        """The bytes of packed ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                     key: str = "doc_id", ids: bool = False) -> DataFrame:
    """Per row of ``docs``: its key, the number of tokens, the SHA-256 of the packed ids and that
    of the bytes decoded from them; with ``ids`` also the token ids as an array.

    NULL and empty texts have no tokens. Repeated rows and keys give a row each. Other columns
    are not read."""
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(table.value)
        for piece in pieces(batches, text, 1 << 20):
            texts = [x or "" for x in piece.rows.column(1).to_pylist()]
            packed = list(coder.encode(texts))
            out = [piece.rows.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
                   pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                   pa.array([hashlib.sha256(coder.decode(p)).hexdigest() for p in packed])]
            names = [key, "n_tokens", "ids_sha256", "decoded_sha256"]
            if ids:
                out.append(pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in packed],
                                    pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(out, names=names)

    schema = f"{key} {kind}, {ENCODED_SCHEMA}" + ", ids array<int>" * ids
    return docs.select(key, text).mapInArrow(run, schema)


def multilingual_ranks() -> dict[bytes, int]:
    """The vocabulary for many languages in the folder TOKENIZER_DIR."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of ``documents`` encoded and decoded."""
    return encode_documents(read_table(spark, data_dir, "documents"), multilingual_ranks())

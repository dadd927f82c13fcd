"""Shared beginnings of conversations, centroid clusters and fingerprints against plain versions of the
same rules. All conversations, vectors and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiworks.llm import centroids, fingerprints, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, marks int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, longer, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in longer[node]) or 1
        saved[node] = sum(saved[x] for x in longer[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        if node:
            longer[node[:-1]].append(node)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(longer[n]), leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


def trie_rows(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("block_turns", [1, 9, 1 << 17])
def test_trie_equals_plain_version(spark, block_turns):
    rnd = random.Random(3)
    conversations = {i: [(rnd.choice("ua"), rnd.choice(["", "é", "hello"])) for _ in range(rnd.randrange(5))] for i in range(-5, 60)}
    conversations |= {i: [("s", "same")] * 3 for i in range(100, 130)} | {99: [("s", "same")] * 40}
    rows = [(c, t, r or None, x or None, "n", 1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rnd.shuffle(rows)
    keys = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id bigint")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), keys, block_turns=block_turns)
    assert trie_rows(found) == plain_trie(conversations)


def test_trie_of_odd_turns(spark):
    rows = [(1, None, "u", "a", "n", 1), (1, 0, "u", "b", "n", 1), (2, 5, "u", "a", "n", 1), (2, 7, "u", "b", "n", 1), (2, 7, "u", "b", "n", 1),
            (None, 0, "u", "a", "n", 1)]
    turns = spark.createDataFrame(rows, TURNS)
    a, b = ("u", "a"), ("u", "b")
    assert trie_rows(prefix_trie.prefix_trie(turns)) == plain_trie({1: [a, b], 2: [a, b, b]})
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
    only = prefix_trie.prefix_trie(turns.limit(0), spark.createDataFrame([(4,), (4,), (2,)], "conv_id bigint"))
    assert trie_rows(only) == plain_trie({4: [], 2: []})


def plain_clusters(vectors: np.ndarray, means: np.ndarray, rounds: int):
    for r in range(rounds + 1):
        square = np.stack([((vectors - c) ** 2).sum(1) for c in means], 1)
        own = square.argmin(1)
        if r < rounds:
            means = np.array([vectors[own == c].sum(0) // (own == c).sum() if (own == c).any() else m for c, m in enumerate(means)])
    return own, square.min(1), means


@pytest.mark.parametrize("spread,k", [(3, 5), (300, 12), (1 << 26, 4), (50, 1)])
def test_clusters_equal_plain_rounds(spark, spread, k):
    rnd = np.random.default_rng(k)
    vectors = rnd.integers(-spread, spread, (700, 4))
    vectors[::9] = vectors[0]
    rows = spark.createDataFrame([(i // 2, v.tolist(), "x") for i, v in enumerate(vectors)], "cluster_of bigint, v array<bigint>, distance string")
    found = centroids.cluster_vectors(rows.repartition(3), vectors[:k], 6, "cluster_of", "v").collect()
    own, square, means = plain_clusters(vectors, vectors[:k], 6)
    assert sorted((r.cluster_of, r.cluster, r.distance) for r in found) == sorted((i // 2, int(c), int(d)) for i, (c, d) in enumerate(zip(own, square)))
    assert {(r.cluster, tuple(r.centroid), r.cluster_inertia, r.inertia) for r in found} == {
        (int(c), tuple(means[c].tolist()), int(square[own == c].sum()), int(square.sum())) for c in own}


def test_vectors_that_cannot_be_clustered_are_left_out(spark):
    rows = [(1, [0.5, -0.26]), (2, [1.0]), (3, None), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [None, 1.0]), (7, [1e30, 0.0])]
    found = centroids.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 2, 10)
    assert [tuple(r) for r in found.collect()] == [(1, [5, -3])]
    start = centroids.first_by_hash(found.limit(0), 3, 2)
    assert centroids.cluster_vectors(found.limit(0), start, 2).collect() == []


def generalised_jaccard(a: str, b: str) -> float:
    def terms(text):
        w = text.lower().split()
        return Counter({x: n / 8 for x, n in Counter(w).items()}) + Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))

    x, y = terms(a), terms(b)
    return sum(min(x[t], y[t]) for t in {*x, *y}) / sum(max(x[t], y[t]) for t in {*x, *y})


def test_fingerprints_estimate_similarity(spark):
    rnd = random.Random(1)
    word = lambda: rnd.choice(["red", "green", "blue"]) + str(rnd.randrange(40))
    pairs = []
    for i in range(60):
        a = [word() for _ in range(rnd.randrange(30, 300))] * rnd.randrange(1, 3)
        pairs.append((i, " ".join(a), " ".join(a[:len(a) * i // 60] + [word() for _ in range(40)])))
    rows = spark.createDataFrame(pairs, "samples int, x string, y string")
    found = fingerprints.fingerprint(rows, {"x": "a", "y": "b"}, 256).select("samples", fingerprints.likeness("a", "b")).collect()
    off = [near - generalised_jaccard(*pairs[i][1:]) for i, near in found]
    assert abs(np.mean(off)) < 0.02 and np.abs(off).max() < 0.15


def test_fingerprints_of_odd_texts(spark):
    long = "word " * 400_000
    rows = [(1, None, ""), (2, " \n", "a"), (3, "Same Text", "same\ttext"), (4, "é", "è"), (5, long, long.upper())]
    frame = spark.createDataFrame(rows, "id int, x string, y string")
    found = fingerprints.fingerprint(frame, {"x": "a", "y": "b"}).select("id", fingerprints.likeness("a", "b"), fingerprints.as_text("a")).collect()
    assert [r[1] for r in found] == [1, 0, 1, 0, 1]
    assert all(len(r[2]) == 8 * fingerprints.SAMPLES for r in found)
    assert fingerprints.fingerprint(frame.limit(0), {"x": "a"}).columns == ["id", "y", "a"]
    with pytest.raises(ValueError):
        fingerprints.fingerprint(frame, {"x": "id"})

"""The pipeline and its stages on small documents. All texts and labels are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline
from kpiworks.llm.suffixes import piece_edges, remove_repeats

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "kept string, predicted string, component_id string, toxic string, piece string")


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(f"{rnd.choice('bdfgklmnprst')}{rnd.choice('aeiou')}{rnd.randrange(400)}" for _ in range(n))


PASSAGE = prose(70, 60)
ITEM = prose(80, 20)
TEXTS = {1: None, 2: "", 3: prose(3, 90), 4: prose(3, 90), 5: prose(3, 90) + " more", 6: prose(6, 80) + " " + PASSAGE,
         7: PASSAGE + " " + prose(7, 80), 8: prose(8, 5) + " " + ITEM, 9: prose(9, 40) + " you zorbling",
         10: prose(10, 20_000)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = TEXTS | {i: prose(i, 30) + " you zorbling" * (i % 4 == 0) for i in range(100, 300)}
    docs = [(i, t, "x", None, len(t or ""), "a", "b", "c", "d", "e") for i, t in texts.items()]
    tables = {"documents": (docs, SCHEMA), "benchmark": ([("q", ITEM), ("r", None)], "item_id string, text string"),
              "labels": ([(i, 1, int(i % 4 == 0)) for i in range(100, 300)], "doc_id bigint, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def planted(df) -> dict:
    return {r.doc_id: r for r in df.filter("doc_id < 100").collect()}


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


@pytest.mark.parametrize("stage,gone", [("toxicity", {9}), ("near_duplicates", {4, 5}), ("decontamination", {8})])
def test_filters_drop_only_what_they_are_for(spark, folder, documents, stage, gone):
    kept = dict(pipeline.STAGES)[stage](spark, documents, folder)
    assert kept.columns == documents.columns
    before = planted(documents)
    assert planted(kept) == {k: r for k, r in before.items() if k not in gone}


def test_repeated_passages_leave_the_first(spark, folder, documents):
    kept = dict(pipeline.STAGES)["repeated_passages"](spark, documents, folder)
    assert kept.schema.simpleString() == documents.schema.simpleString()
    rows, before = planted(kept), planted(documents)
    assert {k for k in before if rows[k] != before[k]} == {4, 5, 7}
    assert (rows[4].text, rows[4].n_chars, rows[4].kept, rows[4].piece) == ("", 0, "a", "e")
    assert rows[5].text == " more"[-len(rows[5].text):] and rows[7].text.strip() == prose(7, 80)


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, documents, stage):
    assert dict(pipeline.STAGES)[stage](spark, documents.limit(0), folder).count() == 0


def test_the_whole_pipeline(spark, folder):
    rows = planted(pipeline.run(spark, folder))
    assert set(rows) == {1, 2, 3, 6, 7, 10}
    assert rows[1].n_tokens == rows[2].n_tokens == 0 < rows[7].n_tokens < rows[10].n_tokens


def test_columns_named_like_results_give_way(documents):
    found = remove_repeats(documents.withColumn("N_Bytes", documents.doc_id))
    assert found.columns == [c for c in documents.columns if c != "kept"] + ["kept", "n_bytes", "n_removed", "n_spans"]


def test_pieces_hold_equal_shares_of_text_not_of_rows(spark):
    rows = [(i, "x" * (50 if i < 4000 else 20_000)) for i in range(4200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    total = sum(len(t) for _, t in rows)
    n = -(-total // 262_144)
    edges = [-1, *piece_edges(docs, "doc_id", "text", n, 262_144), 10_000]
    sizes = [sum(len(t) for k, t in rows if a <= k < b) for a, b in zip(edges, edges[1:])]
    assert len(sizes) == n and max(sizes) < 2 * 262_144

"""A text corpus made ready for training in five stages.

``run(spark, data_dir)`` takes the ``documents`` of a folder through ``STAGES``. Each stage is
written as Parquet and read again as the next one's documents, so a stage works on all that its
predecessor kept and a lost executor costs no more than its own tasks. All stages but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.byte_bpe import encode_documents, multilingual_ranks
from kpiworks.llm.contamination import find_contamination
from kpiworks.llm.similar_sets import near_duplicates
from kpiworks.llm.storage import stored
from kpiworks.llm.suffixes import remove_repeats
from kpiworks.llm.toxicity import grammar_from_tables, score_toxicity
from kpiworks.sources.tables import read_table

#: Texts that one task sorts at a time: executors still hold memory of the stages before.
PIECE_BYTES = 2 << 20


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose key is not in ``rejected``. The keys are written first, so the planner knows
    their size when it chooses the join."""
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the folder's labels, does not reject."""
    grammar = grammar_from_tables(docs, read_table(spark, data_dir, "labels"))
    return without(docs, score_toxicity(docs, grammar).filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest key."""
    return without(docs, near_duplicates(docs).filter("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that an earlier one has; texts may end up empty."""
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    left = remove_repeats(docs.select("doc_id", "text", others), characters=True, piece_bytes=PIECE_BYTES)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    n_chars = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("others.n_chars"))
    changed = {"doc_id": F.col("doc_id"), "text": text, "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    return left.select([changed.get(c, F.col(f"others.{c}")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat items of the folder's ``benchmark``."""
    return without(docs, find_contamination(docs, read_table(spark, data_dir, "benchmark")).filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of the bytes decoded from them."""
    return encode_documents(docs, multilingual_ranks(), ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's rows for the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

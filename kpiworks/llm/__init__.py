"""Operators for preparing large text and web corpora: extraction, language, quality and
toxicity judgements, near-duplicate and repeated-passage removal, benchmark decontamination,
byte-level BPE and WARC archives.

Each module holds one operator with its own parameters, and a thin function of
(spark, data_dir) that applies it to the tables of a data folder. Nothing else in the library
imports this package.
"""

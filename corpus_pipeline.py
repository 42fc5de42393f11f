"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it has left and returns them with the same columns; the last returns
the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_copies, languages, mixing, near_copies, packing
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.workspace import stored
from tidemark.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go."""
    return languages.in_a_language(docs, languages.fitted(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_copies.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return near_copies.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents thinned out or repeated until their sources have the shares they should."""
    return mixing.repeated(mixing.mixed(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in sequences of 2,048 tokens."""
    return packing.packed(docs, tokenizer_file())


STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder, each stored before the next begins."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Corpus jobs: each takes a Spark session and a folder of tables and returns one row per document or piece of one."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import alignment, best_fit, collocations, exact_copies, languages, licenses, mixing, near_copies, packing, secret_tags, sharding, token_counts, vector_links
from tidemark.llm.workspace import new_path
from tidemark.sources.tables import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_copies.exact_copies(_documents(spark, root)).drop("row_digest")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(_documents(spark, root), tokenizer_file())


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.packed(_documents(spark, root), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_documents(spark: SparkSession, root: str, map_path: str | None = None) -> DataFrame:
    """Every document's place in one of 24 shards of near equal bytes; the slot map is kept at ``map_path``."""
    placed = sharding.sharded(_documents(spark, root), shards=24, map_path=map_path or new_path(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    return mixing.mixed(_documents(spark, root).select("doc_id", "source", "text")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document's notices name, and where its best-known phrases stand."""
    found = licenses.license_notices(_documents(spark, root))
    return found.select(
        "doc_id", F.col("_words").alias("n_words"), F.col("_places").alias("n_base"), F.col("_first_word").alias("first_word"),
        F.col("_last_word").alias("last_word"), F.array_join("_phrase_labels", ",").alias("base_labels"),
        F.array_join("_labels", ",").alias("labels"), F.col("_score").alias("score"),
    )


def held_out() -> Column:
    """Whether a document is kept from training; its id alone decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, by a network that learned from the labels of four fifths of them."""
    documents = _documents(spark, root)
    network = languages.fitted(documents.where(~held_out()))
    return languages.identified(documents, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with the number of its near-equals and the group they form."""
    return vector_links.linked_vectors(spark.read.parquet(table_path(root, "embeddings")))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies: at least 85% of their three-word shingles are shared."""
    return near_copies.near_copies(_documents(spark, root), words=3, percent=85)


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all secrets stand."""
    documents = _documents(spark, root)
    found = secret_tags.found_secrets(documents, secret_tags.fitted(documents))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How two vocabularies cut every document, and how common the pairs of tokens are that overlap in it."""
    return alignment.aligned_tokens(_documents(spark, root), tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).drop("groups")


def pack_whole_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in as few sequences as it takes, with a checksum of its ids."""
    pieces = best_fit.packed_whole(_documents(spark, root), tokenizer_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of every language, with the counts that they are judged by."""
    return collocations.collocations(_documents(spark, root))

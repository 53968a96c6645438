"""Corpus jobs over one folder of Parquet tables, each a function of (spark, data folder).

Vocabulary files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.licence_rules import document_licences
from sitescope.llm.line_quality import quality_verdicts
from sitescope.llm.near_duplicates import near_duplicate_classes
from sitescope.llm.packing import pack_documents
from sitescope.llm.page_text import extract_pages
from sitescope.llm.prefix_bpe import decode_ids, encode_texts, read_ranks, token_digests
from sitescope.llm.repeated_passages import remove_repeated_passages
from sitescope.llm.repeated_strings import remove_repeated_strings
from sitescope.llm.token_files import read_token_files, write_token_files
from sitescope.llm.top_products import integer_vectors, top_products
from sitescope.session import fresh_path

WORD_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACK_END_ID = 1
FILE_END_ID = 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and other furniture."""
    return extract_pages(table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stands for the group."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return remove_repeated_passages(table(spark, data_dir, "documents"))


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return document_licences(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return quality_verdicts(table(spark, data_dir, "documents")).drop("boilerplate")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of 2048 tokens, with a checksum per piece."""
    packed = pack_documents(table(spark, data_dir, "documents"), vocabulary_path(WORD_TOKENIZER), PACK_END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def multilingual_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by the multilingual vocabulary and decoded again, as digests."""
    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS))
    return token_digests(decode_ids(encode_texts(table(spark, data_dir, "documents"), ranks), ranks))


def binary_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as binary token files and read back, with a checksum per document."""
    path = fresh_path(spark, "tokens")
    write_token_files(table(spark, data_dir, "documents"), vocabulary_path(WORD_TOKENIZER), FILE_END_ID, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = integer_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_products(vectors.where("id % 50 = 0"), vectors, k=5)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that also start elsewhere, as sizes and a digest of what is left."""
    left = remove_repeated_strings(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(runs: DataFrame) -> DataFrame:
    """Each document's longest run of repeating words, with digests of all its runs and of its collapsed text.

    ``runs`` comes from ``periodic_runs``.  Of equally long runs the first counts, then that of the smallest period.
    """
    length, period = F.col("longest.length"), -F.col("longest.less_period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("less_start"), (-r["period"]).alias("less_period")))
    return runs.withColumn("longest", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.less_start")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.less_period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

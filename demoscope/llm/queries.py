"""The operators applied to whole tables, each with its production parameters.

Every function takes a session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demoscope.llm.byte_model import score_documents
from demoscope.llm.mixing import mix_sources
from demoscope.llm.packing import pack_documents
from demoscope.llm.quality_rules import judge_quality
from demoscope.llm.quality_score import score_quality
from demoscope.llm.simhash import near_duplicates
from demoscope.llm.swap_packing import pack_whole_documents
from demoscope.llm.token_alignment import align_tokenizers
from demoscope.llm.token_counts import section_tokens
from demoscope.llm.top_vectors import top_products
from demoscope.llm.toxicity import score_toxicity
from demoscope.llm.url_rules import judge_urls
from demoscope.llm.words import word_count
from demoscope.sources.tables import read_table

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"),
             ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def fold(key: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id; null ids have none."""
    return F.crc32(key.cast("string")) % folds


def _held_out(key: Column, folds: int, held: int) -> Column:
    return F.coalesce(fold(key, folds) == held, F.lit(False))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by the byte model and by word frequencies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_documents(docs, fold(F.col("doc_id"), 10) != 0)
    return scores.withColumn("held_out", _held_out(F.col("doc_id"), 10, 0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of sources weighted 5, 2, 1 takes."""
    return mix_sources(read_table(spark, data_dir, "documents"), word_count(F.col("text")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``toxic`` uses the threshold of its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    return scored.select(
        "doc.doc_id", _held_out(F.col("doc.doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in every line of every document, from one encoding per document."""
    return section_tokens(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as the classifier sees it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    scored = score_quality(docs, read_table(spark, data_dir, "labels"), fold(F.col("doc_id"), 4) != 2,
                           metadata=["n_chars"])
    return scored.select(
        "doc.doc_id", _held_out(F.col("doc.doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers divide every document, and how common their token pairs are."""
    return align_tokenizers(read_table(spark, data_dir, "documents"))


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in training sequences of 1024 tokens, cut only where it is longer."""
    return pack_whole_documents(read_table(spark, data_dir, "documents"))

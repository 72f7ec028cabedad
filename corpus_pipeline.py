"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept
and the folder of the tables.  Its result is written as Parquet and read
again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demoscope.llm.mixing import mix_sources
from demoscope.llm.packing import pack_documents
from demoscope.llm.quality_rules import judge_quality
from demoscope.llm.simhash import near_duplicates
from demoscope.llm.store import stored
from demoscope.llm.toxicity import score_toxicity
from demoscope.llm.words import word_count
from demoscope.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc`` with an ``id`` made of its content, as document ids may repeat.

    Row numbers would not do: they follow from how files are split among
    tasks, which changes as a cluster gains or loses executors.
    """
    return docs.select(F.struct("*").alias("doc"), F.struct(
        "doc_id", "source", F.xxhash64("text").alias("text")).alias("id"))


def _once(rows: DataFrame) -> DataFrame:
    """One row of each ``id``; repetitions are dropped before rows are shuffled."""
    return rows.dropDuplicates(["id"])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighed quality rules reject."""
    return judge_quality(docs).where("kept").select("doc.*")


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    labels = read_table(spark, data_dir, "labels")
    return score_toxicity(docs, labels, F.lit(True)).where(~F.col("toxic")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, once."""
    rows = _keyed(docs)
    groups = near_duplicates(rows.select("id", "doc.text"), key="id", shingle=3, max_bits=3)
    first = groups.where(F.col("id") == F.col("component_id")).select("id").distinct()
    return _once(rows).join(first, "id").select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A repetition in part counts as a whole one from half the document on.
    Rows that agree in id, source and text share their repetitions.
    """
    rows = _keyed(docs)
    taken = mix_sources(rows.select("id", "doc.source", "doc.text"), word_count(F.col("text")), key="id")
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    chosen = taken.groupBy("id").agg(F.sum(copies).cast("int").alias("copies")).where("copies > 0")
    return (_once(rows).join(chosen, "id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all documents out in training sequences of 1024 tokens, token ids included."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

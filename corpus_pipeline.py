"""Prepares a corpus for training: from raw documents to token counts, in five stages.

Each stage takes the documents that the one before it left and returns those it
keeps, with the columns of ``documents``; the last returns encoded documents.
``run`` stores every stage's result as Parquet before the next one reads it.

Null texts count as empty.  ``doc_id`` should tell documents apart.  Rows that
share one (or have none) stay or go together, except that of equal texts under
one id a single row is left; the mix takes them equally often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.exact_dedup import group_equal_texts, lower_ascii
from wxlake.llm.mixing import mix_sources
from wxlake.llm.quality_forest import judge_documents
from wxlake.llm.sentencepiece_codec import encode_documents
from wxlake.llm.simhash import group_near_duplicates
from wxlake.session import fresh_dir


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``; a null id finds its like."""
    chosen = ids.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(chosen, docs.doc_id.eqNullSafe(chosen["_id"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = judge_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _only(docs, verdicts.where("kept"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts.

    Only where several rows share an id are their texts compared again.
    """
    rows = group_equal_texts(docs)
    ids = rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept")).checkpoint()
    one_row = _only(docs, ids.where("n = 1 and kept"))
    if ids.where("n > 1").isEmpty():
        return one_row
    shared = _only(docs, ids.where("n > 1")).withColumn("_sha", F.sha2(lower_ascii(F.col("text")), 256))
    chosen = rows.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept"))
    is_kept = shared.doc_id.eqNullSafe(chosen["_id"]) & (shared["_sha"] == chosen["_kept"])
    one_each = shared.join(chosen, is_kept, "left_semi").dropDuplicates(["doc_id", "_sha"]).select(docs.columns)
    return one_row.unionByName(one_each)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return _only(docs, group_near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return docs.join(copies, docs.doc_id.eqNullSafe(copies["_id"])).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_one_of_equal),
    ("near-duplicate dedup", keep_one_of_similar),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

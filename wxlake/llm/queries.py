"""The corpus queries: each applies one operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm import merkle
from wxlake.llm.exact_dedup import group_equal_texts, lower_ascii
from wxlake.llm.html_extract import extract_main_text
from wxlake.llm.license_scan import label_licenses
from wxlake.llm.mixing import mix_sources
from wxlake.llm.packing import pack_documents
from wxlake.llm.personal_data import find_personal_data
from wxlake.llm.phrases import collocations
from wxlake.llm.quality_forest import judge_documents
from wxlake.llm.sentencepiece_codec import encode_documents
from wxlake.llm.simhash import group_near_duplicates
from wxlake.llm.substring_dedup import remove_repeated_passages
from wxlake.llm.token_files import read_tokens, write_tokens
from wxlake.session import fresh_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 13 words that an earlier one holds are gone."""
    return remove_repeated_passages(_documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return encode_documents(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is fit for training."""
    return judge_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix with target shares per source."""
    return mix_sources(_documents(spark, folder)).drop("copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in three bits at most."""
    return group_near_duplicates(_documents(spark, folder))


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z, and which one of each group stays."""
    return group_equal_texts(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files written for the corpus, read back from them."""
    path = fresh_dir(spark, "tokens")
    write_tokens(_documents(spark, folder), path)
    return read_tokens(spark, path)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in every document."""
    return label_licenses(_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(_documents(spark, folder))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that some texts were changed.

    About one document in five is tampered with: its A-Z become lower case.  Its new
    digest, folded with the original siblings, then leads to another root.
    """
    text, is_changed = F.col("text"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(text.isNotNull() & is_changed, merkle.digest(*fields, lower_ascii(text)))
    leaves = _documents(spark, folder).select("doc_id", "source", merkle.digest(*fields, text).alias("leaf"), changed.alias("changed"))
    manifest = merkle.build_manifest(leaves, "source", "doc_id")
    found = manifest.rows.withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf"), F.col("proof")))
    root = F.lit(manifest.root)
    return found.select("doc_id", "leaf", "subroot", root.alias("root"), merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of every language."""
    return collocations(_documents(spark, folder))

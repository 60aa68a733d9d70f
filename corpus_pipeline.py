"""Turn raw documents into packed training sequences, materializing the output of each stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.corpus import read_corpus_table
from waypost.llm.decontamination import drop_contaminated
from waypost.llm.host_quality import drop_low_quality
from waypost.llm.jaccard import drop_near_duplicates
from waypost.llm.packing import pack_documents
from waypost.llm.repeated_passages import remove_repeated_passages
from waypost.workspace import ScratchSpace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from high-failure-rate sources."""
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def trim_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages. Drop a document only if this removes all of its words."""
    trimmed_df = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    remaining_df = trimmed_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and their checksum. Null text yields only EOS."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", merge_near_duplicates),
    ("substring_dedup", trim_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in ``sf_dir``; each reads the previous one's Parquet output.

    Every stage processes texts without truncation, drops rows with a null id, deduplicates by id
    (keeping the maximum text), ignores extra columns and returns empty output for empty input.
    """
    scratch = ScratchSpace()
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            scratch.release(previous_df)
    return docs

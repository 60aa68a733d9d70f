"""Job entry points that run the corpus operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.corpus import read_corpus_table, normalize_whitespace
from waypost.llm.decontamination import flag_contaminated
from waypost.llm.host_quality import evaluate_document_quality
from waypost.llm.jaccard import near_duplicate_groups
from waypost.llm.language_id import predict_languages, train_language_model
from waypost.llm.main_text import extract_main_text
from waypost.llm.packing import pack_documents
from waypost.llm.page_archives import archive_pages, list_archived_pages
from waypost.llm.repeated_passages import remove_repeated_passages
from waypost.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from waypost.workspace import resolve_output_dir

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document is contaminated with benchmark passages."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and host filters."""
    return evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "domain",
        "host_failure_rate",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return predict_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add all pages to the WARC archives in ``out_dir`` and list the resulting contents."""
    warc_dir = f"{resolve_output_dir(spark, out_dir)}/warc"
    archive_pages(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return list_archived_pages(spark, warc_dir)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by `URL_RULES`, falling back to keywords."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")

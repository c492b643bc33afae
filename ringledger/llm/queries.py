"""Entry points that run the corpus operators with production settings on a directory of input tables.

The tables are ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import decontamination, mixing, quality, simhash, warc
from ringledger.llm.embedding_dedup import cluster_embeddings
from ringledger.llm.html_extraction import extract_main_text
from ringledger.llm.token_counts import count_section_tokens, split_paragraphs
from ringledger.llm.token_records import write_token_records
from ringledger.llm.tokenization import Vocabulary
from ringledger.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rules_df,
)
from ringledger.sources.workspace import new_run_path

MIX_RECIPE = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_holdout() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def token_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents, then read back each record's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_run_path(spark, "tokens")
    return write_token_records(docs, output_path, Vocabulary(spark)).read(
        with_ids=False
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, broken down by paragraph."""
    return count_section_tokens(
        read_table(spark, data_dir, "documents"),
        split_paragraphs(F.col("text")),
        Vocabulary(spark),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back their records. Raises ``OSError`` if any bytes are corrupt."""
    output_path = output_dir or new_run_path(spark, "warc")
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), output_path)
    records, gaps = warc.recover_archives(
        archives, f"{output_path}/contents", with_payloads=False
    )
    if gap := gaps.first():
        raise OSError(
            f"{gap.path} was damaged at byte {gap.offset} right after it was written: {gap.problem}"
        )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity links and near-duplicate cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_simhash_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the weighted source mix takes from each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_RECIPE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_documents(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    score = quality_model(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_holdout().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )

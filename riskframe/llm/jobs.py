"""The operators applied to a data folder: each job takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) for some of them, ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    archives, contamination, infill, language, licenses, linededup, mixing, neardup, quality, reputation, rules,
    scoring,
)
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import fresh_path


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: each page's payload digest and record type."""
    path = fresh_path(spark, "archives")
    archives.write_archives(read_table(spark, data_dir, "pages"), path)
    found = archives.read_archives(spark, path, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents each document is in, and whether it is the one to keep."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to draw each document so that good, poor and toxic text have their target shares."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def _shown_documents(pages: DataFrame) -> DataFrame:
    """``url`` and ``doc_id`` of each page: it shows the document whose number is the last in its path."""
    number = F.regexp_extract(reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    return pages.select("url", F.when(number != "", number).cast("bigint").alias("doc_id")).where("doc_id is not null")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality by its text and by the host and path of the page that shows it, or its source."""
    docs, labels, pages = (read_table(spark, data_dir, name) for name in ("documents", "labels", "pages"))
    return quality.judge_quality(docs, labels, _shown_documents(pages))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by url rules and its host's reputation.

    The labels of the document that a page shows are the page's outcome.
    """
    pages, labels = read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return reputation.judge_urls(pages, _shown_documents(pages).join(labels, "doc_id").select("url", good.alias("good")))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that stand earlier in the corpus."""
    found = linededup.without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "text", "removed_lines")


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that lie in benchmark text, and the items found."""
    return contamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents with the current policy's verdict."""
    return rules.policy_verdicts(read_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents that aren't held out."""
    return language.language_report(read_table(spark, data_dir, "documents"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's form as fill-in-the-middle text, with digests of that text and of the restored one."""
    made = infill.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    hashed = made.withColumn("output_sha256", F.sha2("output", 256))
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return infill.restore(hashed).select(*columns, F.sha2("text", 256).alias("restored_sha256"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability by word counts and by a self-attention model.

    One document in seven, by its number, is held out from learning.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scoring.score_texts(read_table(spark, data_dir, "documents"), held_out)

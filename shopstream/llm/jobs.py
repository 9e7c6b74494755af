"""The corpus operations as jobs over the named tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import language, license_scan, line_dedup as lines, line_quality, main_text, near_duplicates as near, outliers, packing, secret_scan, source_mix, vector_search
from shopstream.sources.tables import load_table


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies of every document, and which one of each class to keep."""
    return near.near_duplicates(load_table(spark, sf_dir, "documents"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = load_table(spark, sf_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(load_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    docs = load_table(spark, sf_dir, "documents")
    model = line_quality.fit_quality_model(docs.where(~_held_out(3, 1)), load_table(spark, sf_dir, "labels"))
    return line_quality.score_quality(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = load_table(spark, sf_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_weights(pages))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often a mix of 150 % of all words takes each document."""
    return source_mix.mix_sources(load_table(spark, sf_dir, "documents"))


def statistic_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether they fit its language and source."""
    return outliers.reject_outliers(load_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = load_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.where(~_held_out(4, 2)))
    return language.identify_languages(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the known shapes, and all spans."""
    found = secret_scan.scan_secrets(load_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return lines.dedup_lines(load_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in every document: places of the known phrases, and all labels."""
    found = license_scan.scan_licenses(load_table(spark, sf_dir, "documents"))
    both = F.array_sort(F.array_union("phrase_labels", "notice_labels"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(both, ",").alias("labels"), "score")

"""The package's jobs over a folder of tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import exact_dedup, filters, html_text, jaccard, leaks, mixing, passages, quality, toxicity, warc
from cirrus.runtime import run_folder
from cirrus.sources.tables import read_table


#: Score from which a document counts as labelled 1.
PREDICT_FROM = 0.3


def _held_out(folds: int, fold: int) -> Column:
    """Documents of one fold by a checksum of the id: never learned from, so their scores are honest."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _judged(scored: DataFrame, held_out: Column, *more: str) -> DataFrame:
    predicted = (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, *more)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document; a quarter of the labels is held out."""
    documents, held_out = read_table(spark, data_dir, "documents"), _held_out(4, 2)
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    return _judged(toxicity.score_toxicity(documents, model), held_out, "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    documents, held_out = read_table(spark, data_dir, "documents"), _held_out(5, 0)
    trees = quality.fit_quality(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    return _judged(quality.score_quality(documents, trees), held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes from each document, by source weight."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: one row per page, without the payloads."""
    folder = f"{run_folder(spark, 'page-archives')}/warc"
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "verified")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and how much of it they hold."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near copies: 85% of four-word shingles in common."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stands for its text, after two deliveries in order of their ids."""
    documents, index = read_table(spark, data_dir, "documents"), exact_dedup.new_index_name()
    middle = documents.select(F.percentile_approx("doc_id", 0.5)).first()[0]
    later = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    exact_dedup.create_index(spark, index)
    exact_dedup.append_new(documents.filter(~later), index, "first")
    exact_dedup.append_new(documents.filter(later), index, "second")
    return exact_dedup.duplicate_report(documents, index)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the text that is left."""
    kept = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from each language, in every order of the filters."""
    return filters.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

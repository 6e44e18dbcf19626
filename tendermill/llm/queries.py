"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from tendermill.llm.boosting import BoostedTrees
from tendermill.llm.capture_index import build_capture_index
from tendermill.llm.decontamination import mark_contamination
from tendermill.llm.line_dedup import remove_repeated_chunks
from tendermill.llm.mixing import plan_mix
from tendermill.llm.near_dedup import SimilarityConfig, near_duplicates
from tendermill.llm.quality_classifier import score_quality, train_quality_model
from tendermill.llm.quality_rules import LINE_RULES, apply_quality_rules
from tendermill.llm.rows import read_table
from tendermill.llm.substring_dedup import remove_repeated_units
from tendermill.llm.warc import read_captures, write_archives
from tendermill.sources.folders import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def _is_held_out() -> Column:
    """Flag a deterministic 20% of document ids as the holdout set, whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train a quality classifier on the documents in ``labels``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a corpus-sized mix, cycling source weights through 5, 2 and 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, returning each document's remaining text and removed spans."""
    deduplicated = remove_repeated_units(_read_texts(spark, data_dir))
    has_repeats = (col("n_removed_chars") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "n_removed_chars", "removed", "text"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each capture with its position in the merged index."""
    with scratch_folder(spark, "archives") as folder:
        captures = read_captures(
            write_archives(read_table(spark, data_dir, "pages"), folder.path),
            folder.path,
        )
    return build_capture_index(captures).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "index_position", "visit", "n_visits"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component (80% similarity on four-word shingles) and whether it is kept."""
    components = near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return components.select("doc_id", "n_shingles", "component_id", is_kept)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule, and whether it is kept."""
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_lost_words", *(f"n_{rule}_lines" for rule in LINE_RULES)),
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, returning each document's remaining text and removed spans."""
    return remove_repeated_chunks(_read_texts(spark, data_dir)).select(
        "doc_id", "n_removed_chars", "removed", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it is in the holdout set."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, and return the matched items with their locations."""
    marked = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )

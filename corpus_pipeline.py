"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes a session, the previous stage's output, and the directory containing the other tables. All but the
last preserve their input columns, whatever their names. Null texts are treated as empty, null ids sort last, long
texts are not truncated, and empty input produces empty output. Duplicate rows are kept or dropped together until
near-deduplication retains one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tendermill.llm.decontamination import decontaminate
from tendermill.llm.line_dedup import remove_repeated_chunks
from tendermill.llm.mixing import mix
from tendermill.llm.near_dedup import drop_near_duplicates
from tendermill.llm.quality_classifier import score_quality
from tendermill.llm.queries import MIN_QUALITY_SCORE, SOURCE_WEIGHTS, quality_model
from tendermill.llm.rows import WORD_PATTERN, read_table, unnest_row
from tendermill.sources.folders import CheckpointChain


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the other columns in ``row`` so that operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on ``labels``. Keep all rows if there are no usable labels."""
    scored = score_quality(
        _nest_extra_columns(docs), quality_model(spark, docs, sf_dir)
    )
    return unnest_row(
        scored.filter(col("score") >= MIN_QUALITY_SCORE), text=col("text")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars``, and drop documents that become empty as a result."""
    is_modified = col("n_removed_chars") > 0
    deduplicated = remove_repeated_chunks(_nest_extra_columns(docs)).filter(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unnest_row(deduplicated, **updated_columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (linked by 80% shared five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item, even with up to 20% of its words changed."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document up to three times (numbered in ``copy``)."""
    return mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet in the shared checkpoint directory, so losing an executor does not
    recompute earlier stages. Each checkpoint is deleted once the next is written, and the last when Spark exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = CheckpointChain("corpus")
    for _, stage in STAGES:
        docs = checkpoints.materialize(stage(spark, docs, sf_dir))
    return docs

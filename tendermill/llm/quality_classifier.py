"""Train a text quality classifier on labelled documents and score a corpus with it."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tendermill.llm.boosting import BoostedTrees, BoostingConfig
from tendermill.llm.rows import text_or_empty
from tendermill.llm.text_statistics import STATISTICS, TextStatistics
from tendermill.llm.words import iter_text_batches
from tendermill.operators.joins import semi_join
from tendermill.operators.ranking import first_per_key
from tendermill.sources.folders import materialized


def _statistics_column(
    transform: Callable[[np.ndarray], pa.Array], result_type: str
) -> Column:
    """Return a column that applies ``transform`` to the statistics of ``text``."""
    extract_features = TextStatistics()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_batches(batch):
                yield transform(extract_features(texts))

    # Mark the UDF as nondeterministic so that a downstream filter on the result doesn't evaluate it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(text_or_empty())


def _sample_examples(labelled: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the ``sample_size`` rows with the smallest random keys.

    Keys too large to plausibly be selected are filtered out first, so the tasks emit few rows in total.
    """
    random_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    candidates = labelled.filter(random_key * labelled.count() <= 2 * sample_size + 100)
    return candidates.orderBy(random_key, "doc_id").limit(sample_size)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> BoostedTrees:
    """Fit boosted trees on text statistics, using the binary ``quality`` in ``labels`` joined on ``doc_id``.

    Training uses a reproducible sample of at most ``max_examples`` documents, which bounds both the ids broadcast and
    the feature rows collected to the driver. Features come from the text only. Labels with a null id, a quality other
    than 0 or 1, or no matching document are ignored, as are ids with conflicting labels. A duplicated id counts once,
    using one of its texts. With no training examples, the model scores everything 0.5.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    doc_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("quality").cast("double").alias("label"),
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )

    with materialized(semi_join(doc_labels, texts, ["doc_id"]), "labels") as labelled:
        sampled_docs = texts.join(
            broadcast(_sample_examples(labelled, max_examples, seed)), "doc_id"
        )
        statistics = _statistics_column(
            lambda features: pa.array(list(features), pa.list_(pa.float64())),
            "array<double>",
        )
        featurized_docs = sampled_docs.select(
            "doc_id", "label", statistics.alias("statistics")
        )
        examples = (
            first_per_key(featurized_docs, ["doc_id"], [col("statistics")])
            .toArrow()
            .sort_by("doc_id")
        )
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return boosting.fit(feature_matrix, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the predicted probability that a text is high quality, in one pass without a shuffle.

    Null texts are scored as empty, and long texts are scored in full. Identical texts get identical scores regardless
    of other columns. Those columns pass through, but an existing ``score`` is overwritten. Empty input returns no rows.
    """
    return docs.withColumn(
        "score",
        _statistics_column(
            lambda features: pa.array(model.probabilities(features)), "double"
        ),
    )

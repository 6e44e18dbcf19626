import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tendermill.llm import queries
from tendermill.llm.boosting import BoostingConfig
from tendermill.llm.quality_classifier import score_quality, train_quality_model
from tendermill.llm.text_statistics import STATISTICS, TextStatistics
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_recall_is_high_for_both_classes(spark, large):
    labels_by_id = {row["doc_id"]: row["quality"] for row in read_rows(large, "labels")}
    scored_rows = collect_rows(queries.quality_scores(spark, large))
    assert all(row["held_out"] == _is_held_out(row["doc_id"]) for row in scored_rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) > 0.8 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, medium, tmp_path):
    labels = [
        row | {"quality": row["quality"] ^ _is_held_out(row["doc_id"])}
        for row in read_rows(medium, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium}/documents.parquet", tmp_path)
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, medium),
    )


def test_flattened_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).random((3_000, 3))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(float)
    model = BoostingConfig().fit(samples[:2_000], labels[:2_000])
    probabilities = model.probabilities(samples[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.98

    for sample, probability in zip(samples[2_000:2_020], probabilities):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_are_independent_of_other_texts_in_batch():
    compute_stats = TextStatistics()
    text = "Go go go go!\n7 | x\n7 | x"
    single_stats = compute_stats([text])[0]
    batched_stats = compute_stats(["before it", "", text, "after"])[2]
    assert single_stats.tolist() == batched_stats.tolist()
    expected = {
        "n_words": 10,
        "stutter_share": 0.2,
        "bar_share": 2 / 24,
        "n_lines": 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: single_stats[STATISTICS.index(name)] for name in expected} == expected


def test_trains_on_bounded_sample_and_scores_all_rows_with_edge_case_inputs(spark):
    class SpyBoostingConfig(BoostingConfig):
        def fit(self, rows, labels):
            training_sizes.append(len(rows))
            return super().fit(rows, labels)

    # The low-quality documents are synthetic test data.
    texts = [
        generate_text(doc_id, 60).replace(" ", " " if doc_id % 2 else "$$$ ")
        for doc_id in range(200)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents() + list(enumerate(texts))),
        "Score",
        "label",
    )
    training_sizes = []
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (0, 0),
        (9001, 0),
        (9009, 1),
        (9010, 1),
    ]
    labels = table(
        spark,
        LABEL_SCHEMA,
        labels + [(None, 1), (9002, None), (9003, 7), (9004, 0), (9004, 1), (12345, 1)],
    )
    train_quality_model(docs_df, labels, boosting=SpyBoostingConfig())
    scored_rows = collect_rows(
        score_quality(
            docs_df,
            train_quality_model(
                docs_df, labels, max_examples=40, boosting=SpyBoostingConfig()
            ),
        )
    )

    assert training_sizes == [203, 40] and len(scored_rows) == 200 + len(
        edge_case_documents()
    )
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert (
        all(0 < row["score"] < 1 for row in scored_rows)
        and scores[9001] == scores[9002]
    )
    assert all(round(scores[doc_id]) == doc_id % 2 for doc_id in range(200))
    assert_conflicting_columns_preserved(scored_rows)


def test_score_is_one_half_without_training_examples(spark):
    model = train_quality_model(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5
    assert score_quality(documents(spark, []), model).isEmpty()

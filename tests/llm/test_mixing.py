from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tendermill.llm import mixing, queries
from tendermill.llm.mixing import mix, plan_mix
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, read_rows, collect_rows


def _expected_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    capped_sources: set = set()
    while True:
        remaining_words = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        words_per_weight = Fraction(
            remaining_words,
            sum(weights[source] for source in sizes.keys() - capped_sources),
        )
        targets = {
            source: (
                3 * sizes[source]
                if source in capped_sources
                else words_per_weight * weights[source]
            )
            for source in sizes
        }
        if not (
            sources_over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


def _assert_meets_targets(plan_rows: list[dict], docs: list[tuple]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = _expected_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )

    expected = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in docs
    )
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in plan_rows)
        == expected
    )
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["size"] * row["copies"] and 0 <= row["copies"] <= 3
        assert (
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            if row["size"]
            else row["copies"] == 0
        )
    for source, rows in rows_by_source.items():
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 0.01
        )


def test_sample_data_meets_targets_without_python_udfs(spark, medium):
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(medium, "documents")
    ]
    plan_df = queries.source_mix(spark, medium)
    _assert_meets_targets(collect_rows(plan_df), docs)
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)


def test_edge_cases_with_deep_tree_meet_targets_regardless_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    monkeypatch.setattr("tendermill.llm.rows._NUMBERS_AT_ONCE", 7)
    docs = edge_case_documents() + [
        (doc_id, generate_text(doc_id, 5 + doc_id % 90), "hot") for doc_id in range(400)
    ]
    docs += [(1, generate_text("same row", 900), "twins")] * 150 + [(2, "", "wordless")]
    plan_rows = collect_rows(
        plan_mix(with_conflicting_columns(documents(spark, docs)), (5, 2, 1))
    )
    _assert_meets_targets(plan_rows, docs)
    assert_same_rows(
        plan_mix(documents(spark, docs[::-1]).coalesce(1), (5, 2, 1)), plan_rows
    )

    mixed_rows = collect_rows(
        mix(with_conflicting_columns(documents(spark, docs), "COPY"), (5, 2, 1))
    )
    assert_conflicting_columns_preserved(mixed_rows)
    expected = Counter(
        (row["doc_id"], row["source"])
        for row in plan_rows
        for _ in range(row["copies"])
    )
    assert Counter((row["doc_id"], row["source"]) for row in mixed_rows) == expected
    assert len(
        {(row["doc_id"], row["source"], row["text"], row["copy"]) for row in mixed_rows}
    ) == len(mixed_rows)


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = [
        (doc_id, "w " * (3 if doc_id % 2 else 60), "web") for doc_id in range(4_000)
    ] + [(0, "w", "unlisted")]
    plan_rows = collect_rows(plan_mix(documents(spark, docs), {"web": 1}, share=0.3))
    for size, expected in ((3, 600), (60, 600), (1, 0)):
        assert sum(
            row["copies"] for row in plan_rows if row["size"] == size
        ) == pytest.approx(expected, rel=0.12)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents(spark, []), (1,)).isEmpty()
        and mix(documents(spark, []), {"a": 1}).isEmpty()
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, []), (1, -1))

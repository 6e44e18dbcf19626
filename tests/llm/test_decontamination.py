import random
import re

import pyarrow as pa
import pytest

from tendermill.llm import queries
from tendermill.llm.decontamination import (
    MatchConfig,
    decontaminate,
    mark_contamination,
)
from tendermill.llm.edit_matching import PieceIndex, edit_distances
from tendermill.llm.words import folded_alphabet, split_words
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    replace_random_words,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_rows

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def _reference_edit_distances(pattern: list, text: list) -> list[int]:
    column = list(range(len(pattern) + 1))
    distances = []
    for symbol in text:
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        distances.append(column[-1])
    return distances


@pytest.mark.parametrize("length", [1, 2, 9, 64, 65, 200])
def test_bit_parallel_edit_distances_match_dynamic_programming(length):
    rng = random.Random(length)
    for _ in range(10):
        pattern = rng.choices(range(3), k=length)
        text = rng.choices(range(4), k=250)
        assert edit_distances(pattern, text) == _reference_edit_distances(pattern, text)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(block_chars=200),
        MatchConfig(error_percent=0),
        MatchConfig(error_percent=45),
    ],
)
def test_matching_has_no_false_negatives_or_false_positives(spark, matching):
    rng = random.Random(2)
    items = [rng.choices("abcd", k=rng.randint(3, 22)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(1, 60)) for _ in range(80)]
    for text, item in zip(texts, items * 3):
        texts.append(text[:9] + item[: 1 + len(text) % 30] + item[1 + len(text) % 28 :])
    benchmark_df = table(spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    marked_rows = collect_rows(
        mark_contamination(
            documents(spark, list(enumerate(map(" ".join, texts)))),
            benchmark_df,
            matching,
        )
    )

    assert any(row["contaminated"] for row in marked_rows)
    for row in marked_rows:
        distances = {
            item_id: min(_reference_edit_distances(item, texts[row["doc_id"]]))
            for item_id, item in enumerate(items)
        }
        max_distances = {
            item_id: len(item) * matching.error_percent // 100
            for item_id, item in enumerate(items)
            if item[4:]
        }
        expected = [
            (item_id, distances[item_id])
            for item_id in max_distances
            if distances[item_id] <= max_distances[item_id]
        ]
        assert [
            (match["item_id"], match["distance"]) for match in row["matches"]
        ] == expected
        for match in row["matches"]:
            matched_words = row["text"][match["start"] : match["end"]].split(" ")
            assert (
                _reference_edit_distances(items[match["item_id"]], matched_words)[-1]
                == match["distance"]
            )


def test_item_with_identical_pieces_is_looked_up_once_per_hit():
    index = PieceIndex(
        split_words(["la " * 304], folded_alphabet()), error_percent=20, min_words=5
    )
    assert len(index.probes) == 2
    assert list(
        index.search(split_words(["", "oh " + "la " * 5_000], folded_alphabet()))
    ) == [(1, 0, 0, 1, 305)]


def test_finds_all_exact_matches_in_sample_data(spark, medium):
    def normalize_text(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.casefold()), ""])

    items = [normalize_text(row["text"]) for row in read_rows(medium, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_rows(medium, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    marked_rows = collect_rows(queries.benchmark_contamination(spark, medium))
    assert exact_match_ids == {
        row["doc_id"]
        for row in marked_rows
        if any(match["distance"] == 0 for match in row["matches"])
    }
    assert len(marked_rows) == len(texts) and 0 < sum(
        row["contaminated"] for row in marked_rows
    ) <= 1.2 * len(exact_match_ids)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 20)
    long_doc_suffix = " ".join(generate_text("long", 60_000, 40).split()[-30:])
    items = [
        (1, item),
        (1, item),
        (None, long_doc_suffix),
        (3, generate_text("twice", 80, 10)),
        (4, None),
        (5, ""),
        (6, "word"),
    ]
    item_variants = [
        (1, f"Maße: {item.upper()}"),
        (2, replace_random_words(item, 0, 4)),
        (3, replace_random_words(item, 0, 5)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents() + item_variants), "matches"
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, items)

    marked_rows = collect_rows(
        mark_contamination(docs_df, benchmark_df).orderBy("doc_id")
    )
    matches = [
        (row["doc_id"], match["item_id"], match["distance"])
        for row in marked_rows
        for match in row["matches"]
    ]
    assert matches == [
        (None, 3, 0),
        (1, 1, 0),
        (2, 1, 4),
        (9007, None, 0),
        (9009, 3, 0),
        (9009, 3, 0),
    ]
    (match,) = next(row["matches"] for row in marked_rows if row["doc_id"] == 1)
    assert item_variants[0][1][match["start"] : match["end"]] == item.upper().rstrip(
        "."
    )

    clean_rows = collect_rows(decontaminate(docs_df, benchmark_df))
    assert (
        len(clean_rows) == len(marked_rows) - len(matches)
        and clean_rows[0]["matches"] == "matches"
    )
    assert_conflicting_columns_preserved(marked_rows + clean_rows)


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, [(1, "text")]), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert mark_contamination(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, generate_text(0, 9))])
    ).isEmpty()

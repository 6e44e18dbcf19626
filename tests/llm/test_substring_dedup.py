import random
import re

import pytest
from pyspark.sql.functions import col

from tendermill.llm import queries
from tendermill.llm.substring_dedup import remove_repeated_units
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    cut,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_rows


def _normalize_words(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", text.lower()))


def _rows_by_doc_id(df) -> dict:
    return {row["doc_id"]: row for row in collect_rows(df)}


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_only_first_occurrence_of_duplicate_units(spark, unit, separator):
    rng = random.Random(1)
    units = [
        generate_text(i, 2 + i % 9, 3 if unit == "paragraph" else 0) for i in range(60)
    ]
    formatters = (
        str,
        lambda text: text.replace("ba", "BA"),
        lambda text: text.replace(" ", ",  "),
    )
    texts = [
        separator.join(
            rng.choice(formatters)(unit_text) for unit_text in rng.choices(units, k=5)
        )
        for _ in range(40)
    ]
    result = _rows_by_doc_id(
        remove_repeated_units(
            documents(spark, list(enumerate(texts))), unit, 4, passage_words=None
        )
    )

    seen = set()
    for doc_id, text in enumerate(texts):
        expected_units = []
        for unit_text in text.split(separator):
            if (
                len(_normalize_words(unit_text)) < 4
                or _normalize_words(unit_text) not in seen
            ):
                expected_units.append(unit_text)
            seen.add(_normalize_words(unit_text))
        assert (
            result[doc_id]["text"]
            == separator.join(expected_units)
            == cut(text, result[doc_id]["removed"])
        )
        assert result[doc_id]["n_removed_chars"] == len(text) - len(
            result[doc_id]["text"]
        )


def test_removes_inline_duplicate_passages_and_preserves_surrounding_text(spark):
    passages = [generate_text(f"passage {i}", 50) for i in range(40)]
    passages = [
        passage.replace(".", "") if i % 2 else passage
        for i, passage in enumerate(passages)
    ]
    contexts = [
        (
            generate_text(f"before {i}", 1 + i).rstrip("."),
            generate_text(f"after {i}", 40),
        )
        for i in range(160)
    ]
    texts = [
        f"{before} {passages[i % 40]} {after}"
        for i, (before, after) in enumerate(contexts)
    ]
    result = _rows_by_doc_id(
        remove_repeated_units(documents(spark, list(enumerate(texts))))
    )

    assert all(result[doc_id]["text"] == texts[doc_id] for doc_id in range(40))
    for doc_id, (before, after) in list(enumerate(contexts))[40:]:
        row = result[doc_id]
        assert row["text"].startswith(f"{before} ") and row["text"].endswith(
            f" {after}"
        )
        assert len(_normalize_words(texts[doc_id])) - len(
            _normalize_words(row["text"])
        ) >= (50 if doc_id % 2 else 49)
        (span,) = row["removed"]
        assert span["first_doc_id"] in range(doc_id % 40, doc_id, 40)
        assert row["text"] == cut(texts[doc_id], row["removed"])


def test_removal_stops_at_passage_boundary_when_adjacent_sentences_share_a_word(spark):
    passages = [
        generate_text(f"passage {i}", 51 + 7 * i, i % 3 * 11) for i in range(20)
    ]
    contexts = [
        (f"{generate_text(-i - 1, 25)} for{i} it.", f"The {generate_text(i, 25)}")
        for i in range(60)
    ]
    texts = [
        f"{before} {passages[i % 20]} {after}"
        for i, (before, after) in enumerate(contexts)
    ]
    result = _rows_by_doc_id(
        remove_repeated_units(documents(spark, list(enumerate(texts))))
    )
    assert [result[doc_id]["text"] for doc_id in range(60)] == texts[:20] + [
        " ".join(context) for context in contexts[20:]
    ]


def test_deduplicates_passage_within_single_document(spark):
    passage = generate_text("passage", 73).replace(".", "")
    docs_df = documents(spark, [(1, f"one {passage} two {passage} {passage} three")])
    assert (
        collect_rows(remove_repeated_units(docs_df))[0]["text"]
        == f"one {passage} two three"
    )


def test_long_near_duplicate_keeps_only_changed_words(spark):
    words = generate_text("long copy", 2_000).replace(".", "").split()
    edited_words = [
        f"new{position}" if position % 333 == 100 else word
        for position, word in enumerate(words)
    ]
    result = _rows_by_doc_id(
        remove_repeated_units(
            documents(spark, [(1, " ".join(words)), (2, " ".join(edited_words))])
        )
    )
    assert result[1]["text"].split() == words
    assert result[2]["text"].split() == [
        f"new{position}" for position in range(100, 2_000, 333)
    ]


def test_removes_only_repeated_text_from_sample_data(spark, medium):
    result = _rows_by_doc_id(queries.substring_dedup(spark, medium))
    seen_hashes = {30: set(), 50: set()}
    for doc in sorted(read_rows(medium, "documents"), key=lambda doc: doc["doc_id"]):
        words, row = _normalize_words(doc["text"]), result[doc["doc_id"]]
        ngram_hashes = {
            size: [
                hash(words[start : start + size])
                for start in range(len(words) - size + 1)
            ]
            for size in seen_hashes
        }
        if seen_hashes[50].intersection(ngram_hashes[50]):
            assert row["has_repeats"]
        if seen_hashes[30].isdisjoint(ngram_hashes[30]) and len(
            set(ngram_hashes[30])
        ) == len(ngram_hashes[30]):
            assert not row["has_repeats"]
        assert row["text"] == cut(doc["text"], row["removed"])
        for size in seen_hashes:
            seen_hashes[size].update(ngram_hashes[size])


def test_rank_by_selects_retained_copy_and_repeated_word_run_keeps_prefix(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(0, 40), None),
            (2, generate_text(0, 40), "b"),
            (3, generate_text(0, 40), "a"),
            (4, "la " * 200),
        ],
    )
    result = _rows_by_doc_id(remove_repeated_units(docs_df, rank_by=["source"]))
    assert [result[doc_id]["text"] for doc_id in (1, 2, 3, 4)] == [
        "",
        "",
        generate_text(0, 40),
        " ".join(["la"] * 30),
    ]


def test_edge_case_rows_are_unchanged_except_duplicate_with_null_id(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "Removed"
    ).withColumn("original", col("text"))
    rows = collect_rows(remove_repeated_units(docs_df))
    assert len(rows) == len(edge_case_documents())
    assert [
        (row["doc_id"], row["text"]) for row in rows if row["text"] != row["original"]
    ] == [(None, "")]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_units(documents(spark, [])).isEmpty()

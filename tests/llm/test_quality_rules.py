from collections import Counter

from tendermill.llm import queries
from tendermill.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    only,
    get_physical_plan,
    read_rows,
    collect_rows,
)


def _expected_counts(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_sample_data_counts_match_reference_and_verdicts_agree_with_labels(
    spark, medium
):
    verdicts_df = queries.rule_verdicts(spark, medium)
    rows = collect_rows(verdicts_df)
    expected = [
        _expected_counts(row["doc_id"], row["text"])
        for row in read_rows(medium, "documents")
    ]
    assert_same_rows(only(rows, *expected[0]), expected)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Python", "Arrow", "Exchange")
    )

    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(medium, "labels")
    }
    matches_label = [
        row["kept"] == labels_by_id[row["doc_id"]]
        for row in rows
        if row["doc_id"] in labels_by_id
    ]
    assert sum(matches_label) > 0.9 * len(matches_label)


def test_edge_case_counts_match_reference(spark):
    texts = [
        "a b",
        "a b c",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c a b C",
        "ab c d a bc d",
    ]
    docs = edge_case_documents() + list(
        enumerate([*texts, "x\nx\nx \n\n\nx\r\n \n ", "la " * 50_000, "<#*$%&|>é😀"])
    )
    rows = collect_rows(
        apply_quality_rules(with_conflicting_columns(documents(spark, docs), "KEPT"))
    )
    expected = [_expected_counts(doc[0], doc[1]) for doc in docs]
    assert_same_rows(only(rows, *expected[0]), expected)
    assert not any(row["kept"] for row in rows if row["base_failed"])
    assert_conflicting_columns_preserved(rows)


def test_failing_lines_are_removed_and_counted(spark):
    valid_lines = [
        generate_text(1, 40),
        "",
        f"{generate_text(2, 60)} It explains the privacy policy at length.",
        "He said: “Yes.” And left",
    ]
    invalid_lines = [
        "Home | News | About us",
        "© 2026. All Rights Reserved.",
        "Read more",
        "WIN!!! BIG$$$ now.",
    ]
    (row,) = collect_rows(
        apply_quality_rules(
            documents(
                spark,
                [(1, "\n".join([invalid_lines[0], *valid_lines, *invalid_lines[1:]]))],
            )
        )
    )
    assert row["clean_text"] == "\n".join(valid_lines) and row["kept"]
    assert (
        row["n_navigation_lines"],
        row["n_boilerplate_lines"],
        row["n_punctuation_lines"],
    ) == (1, 1, 2)
    assert row["n_lost_words"] == len(split_words(" ".join(invalid_lines)))


def test_removed_word_limit_is_inclusive(spark):
    docs = [
        (
            n_removed,
            f"{generate_text('good', 100 - n_removed)}\n{generate_text('bad', n_removed).replace('.', '')}",
        )
        for n_removed in (40, 41)
    ]
    verdicts = collect_rows(
        apply_quality_rules(documents(spark, docs)).orderBy("doc_id")
    )
    assert [(row["base_failed"], row["kept"]) for row in verdicts] == [
        (False, True),
        (False, False),
    ]


def test_filtering_on_verdict_does_not_recompute_counts(spark, small):
    filtered_df = apply_quality_rules(
        with_conflicting_columns(spark.read.parquet(f"{small}/documents.parquet"))
    ).filter("kept")
    assert get_physical_plan(filtered_df).count("arrays_zip") == 1
    assert_conflicting_columns_preserved(collect_rows(filtered_df))
    assert collect_rows(
        filtered_df.filter("source = 'src1'").select("doc_id", "clean_text")
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()

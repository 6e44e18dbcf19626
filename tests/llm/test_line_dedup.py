from pyspark.sql.functions import col

from tendermill.llm import queries
from tendermill.llm.line_dedup import Chunker, remove_repeated_chunks
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    cut,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_rows


def _chunk_text(text: str) -> list[str]:
    return [text[start:end] for start, end in Chunker().chunks(text)]


def test_chunks_cover_text_and_are_shift_resistant():
    text = generate_text("block", 3_000, 6)
    chunks = _chunk_text(text)
    assert "\n".join(chunks) == text and all(
        1 <= chunk.count("\n") <= 32 for chunk in chunks
    )
    for n_lines in range(1, 9):
        assert (
            len(
                set(chunks)
                - set(_chunk_text(f"{generate_text(n_lines, 5 * n_lines, 5)}\n{text}"))
            )
            <= 3
        )
    assert (
        _chunk_text("one line\n\n \n") == []
        and max(map(len, _chunk_text("same\n" * 500))) < 5 * 34
    )


def test_sample_data_matches_sequential_dedup_in_doc_id_order(spark, medium):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.line_chunk_dedup(spark, medium))
    }
    first_doc_id_by_chunk = {}
    for doc in sorted(read_rows(medium, "documents"), key=lambda doc: doc["doc_id"]):
        expected, row = [], rows_by_id[doc["doc_id"]]
        for start, end in Chunker().chunks(doc["text"]):
            if (chunk := doc["text"][start:end]) in first_doc_id_by_chunk:
                expected.append((start, chunk.rstrip(), first_doc_id_by_chunk[chunk]))
            first_doc_id_by_chunk.setdefault(chunk, doc["doc_id"])
        spans = [tuple(span.values()) for span in row["removed"]]
        assert [
            (start, doc["text"][start:end].rstrip(), first_doc_id)
            for start, end, first_doc_id in spans
        ] == expected
        assert row["text"] == cut(doc["text"], row["removed"])
    assert any(row["removed"] for row in rows_by_id.values())


def test_removes_duplicate_footers_but_keeps_single_repeated_line(spark):
    footer = generate_text("footer", 200, 5)
    shared_line = "A line that all of them have."
    bodies = [
        f"{generate_text(i, 7)}\n{shared_line}\n{generate_text(-i - 1, 5 * (1 + i % 6), 5)}"
        for i in range(60)
    ]
    docs_df = documents(
        spark, [(doc_id, f"{text}\n{footer}") for doc_id, text in enumerate(bodies)]
    )
    for row in collect_rows(remove_repeated_chunks(docs_df)):
        assert row["text"].startswith(bodies[row["doc_id"]])
        assert (
            row["n_removed_chars"] > 0.7 * len(footer)
            if row["doc_id"]
            else not row["removed"]
        )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    class ConstantDigestChunker(Chunker):
        def digest(self, chunk: str) -> bytes:
            return bytes(16)

    docs_df = documents(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb\n\n")])
    result_df = remove_repeated_chunks(docs_df, ConstantDigestChunker()).orderBy(
        "doc_id"
    )
    assert [row["text"] for row in collect_rows(result_df)] == ["a\nb", "a\nB", ""]


def test_edge_case_rows_are_unchanged_except_duplicate_with_null_id(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "removed"
    ).withColumn("original", col("text"))
    rows = collect_rows(remove_repeated_chunks(docs_df))
    assert len(rows) == len(edge_case_documents())
    assert [
        (row["doc_id"], row["text"]) for row in rows if row["text"] != row["original"]
    ] == [(None, "")]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()

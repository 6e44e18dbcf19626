from collections import Counter

import numpy as np
import pytest

from tendermill.llm.token_counts import count_tokens
from tendermill.llm.token_files import TokenFormat, Vocabulary, write_token_files
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def _reference_token_counts(path: str, tokens: list[int], separator: int) -> list[dict]:
    rows, start = [], 0
    for offset, token in enumerate([*tokens, None]):
        if token == separator or (token is None and offset > start):
            location = {"path": path, "position": len(rows), "start": start}
            rows.append(
                location | {"n_tokens": offset - start, "terminated": token is not None}
            )
            start = offset + 1
    return rows


@pytest.mark.parametrize(
    ("form", "block_tokens"),
    [(TokenFormat(7), 1), (TokenFormat(7), 5), (TokenFormat(7, 4), 64)],
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, form, block_tokens
):
    tokens_by_file = {
        "random": np.random.default_rng(0).integers(12, size=150).tolist(),
        "one long": [1] * 40 + [7],
        "no separator": [7 << 8, 0] * 6,
        "only separators": [7] * 6,
        "cut off": [1, 1, 1, 1, 7, 2],
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, form.dtype).tobytes() + b"\7" * (name == "cut off")
        )
    names = [*tokens_by_file, "random"]
    sizes = [(tmp_path / name).stat().st_size for name in names]
    files_df = make_df(
        spark,
        path=[*names, None, "unsized"],
        size=[*sizes, 8, None],
        offset=[0] * (len(names) + 2),
    )
    expected = [
        row
        for name, tokens in tokens_by_file.items()
        for row in _reference_token_counts(name, tokens, 7)
    ]
    assert_same_rows(
        count_tokens(files_df, str(tmp_path), form, block_tokens), expected
    )


def test_documents_round_trip_through_token_files(spark, tmp_path):
    vocabulary = Vocabulary()
    output_dir = tmp_path / "new folder"
    docs = (
        edge_case_documents()
        + [(doc_id, generate_text(doc_id, 50)) for doc_id in range(30)]
        + [(99, "a<|endoftext|>b")]
    )
    docs += [(100, " " * 1_200_000 + "a")]
    manifest_df = write_token_files(
        with_conflicting_columns(documents(spark, docs)),
        str(output_dir),
        vocabulary,
        max_file_bytes=2_000,
    )
    count_rows = collect_rows(
        count_tokens(manifest_df, str(output_dir), vocabulary.format, 50_000).join(
            manifest_df, ["path", "position"]
        )
    )

    def decode_document(row: dict) -> str:
        tokens = np.fromfile(output_dir / row["path"], vocabulary.format.dtype)
        return encoding.decode(
            tokens[row["start"] : row["start"] + row["n_tokens"]].tolist()
        )

    encoding = vocabulary.encoding()
    assert Counter(
        (row["doc_id"], decode_document(row)) for row in count_rows
    ) == Counter((doc[0], doc[1] or "") for doc in docs)
    assert {row["path"] for row in count_rows} == {
        file.name for file in output_dir.iterdir()
    }


def test_write_token_files_is_idempotent(spark, tmp_path):
    docs_df = make_df(spark, doc_id=[1, 2], text=["one", "two"])
    vocabulary = Vocabulary()
    first_run_rows = collect_rows(write_token_files(docs_df, str(tmp_path), vocabulary))
    assert_same_rows(
        write_token_files(docs_df, str(tmp_path), vocabulary), first_run_rows
    )
    assert {file.name for file in tmp_path.iterdir()} == {
        row["path"] for row in first_run_rows
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    manifest_df = write_token_files(documents(spark, []), str(tmp_path), Vocabulary())
    assert count_tokens(manifest_df, str(tmp_path), TokenFormat(0)).isEmpty()

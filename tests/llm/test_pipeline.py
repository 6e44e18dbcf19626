import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tendermill.sources.folders import materialize
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

FOOTER = generate_text("footer", 150, 5)
ITEM = generate_text("item", 25)
GOOD, JUNK = range(60), range(100, 130)
FOOTED, FOOTED_TOO, EXACT_COPY, ONE_LINE, NEAR_COPY, LEAK = range(200, 206)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    # The low-quality documents and the benchmark item are synthetic test data.
    texts = {doc_id: generate_text(doc_id, 80 + doc_id, 12) for doc_id in GOOD}
    texts |= {
        doc_id: generate_text(doc_id, doc_id, 12).replace(" ", "### ")
        for doc_id in JUNK
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 90, 10)}\n{FOOTER}"
        for doc_id in (FOOTED, FOOTED_TOO)
    }
    texts |= {
        EXACT_COPY: texts[0],
        ONE_LINE: generate_text("line", 200),
        NEAR_COPY: replace_random_words(generate_text("line", 200), 0, 2),
    }
    texts[LEAK] = f"{generate_text('leak', 70)} {ITEM} {generate_text('rest', 30)}"
    docs_df = documents(
        spark,
        edge_case_documents()
        + [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()],
    )

    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long")),
        "score",
        "removed",
        "matches",
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels = {"doc_id": [*GOOD, *JUNK], "quality": [1] * len(GOOD) + [0] * len(JUNK)}
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_output_and_shuffles_text_at_most_once(
    spark, data_dir
):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = [collect_rows(docs_df)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        result_df = stage(spark, docs_df, data_dir)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert (
                len(
                    re.findall(
                        r"\) Exchange\nInput .*(?:row|text)#",
                        get_physical_plan(result_df.select("*")),
                    )
                )
                <= 1
            )
        docs_df = materialize(result_df, name)
        rows_by_stage.append(collect_rows(docs_df))
        assert_conflicting_columns_preserved(rows_by_stage[-1])

    id_counts = [Counter(row["doc_id"] for row in rows) for rows in rows_by_stage]
    low_quality_ids, emptied_ids, near_duplicate_ids, contaminated_ids = (
        before - after for before, after in zip(id_counts, id_counts[1:5])
    )
    assert {doc_id for doc_id in low_quality_ids if doc_id in range(9000)} == set(JUNK)
    assert emptied_ids == {EXACT_COPY: 1, None: 1}
    assert near_duplicate_ids == {NEAR_COPY: 1, 9005: 1, 9009: 1}
    assert contaminated_ids == {LEAK: 1}

    deduplicated_texts = {row["doc_id"]: row["text"] for row in rows_by_stage[2]}
    assert (
        FOOTER in deduplicated_texts[FOOTED]
        and FOOTER[-200:] not in deduplicated_texts[FOOTED_TOO]
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "score"
        for row in rows_by_stage[5]
    )
    assert (
        id_counts[5].keys() <= id_counts[4].keys()
        and max(row["copy"] for row in rows_by_stage[5]) == 2
    )

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(mixed_df, rows_by_stage[5])
    shared_dir = Path(mixed_df.inputFiles()[0].removeprefix("file:")).parents[2]
    assert len(list(shared_dir.glob("corpus-*"))) == 1


def test_empty_input_returns_no_rows(spark, data_dir):
    docs_df = documents(spark, [])
    assert all(
        stage(spark, docs_df, data_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )

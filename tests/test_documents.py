"""Tests that XML parsing uses bounded memory regardless of a task's input size. All documents are synthetic."""

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam

from tendermill.ingestion import queries as ingestion
from tendermill.sources.documents import read_xml
from tendermill.streaming.queries import stream_notice_files
from tests.odd_rows import files
from tests.support import make_df, write_dataset

N_FILES, DESCRIPTION_BYTES = 400, 100_000
MOST_BYTES_IN = 12_000_000
MOST_BYTES_OUT = 3_000_000


@pytest.fixture(scope="module")
def bulky(tmp_path_factory) -> str:
    """Source tables with 40 MB of landed notices, each with one lot."""
    project = f"<ProcurementProject><Description>{'x' * DESCRIPTION_BYTES}</Description></ProcurementProject>"
    lot = f"<ProcurementProjectLot>{project}</ProcurementProjectLot>"
    contents = {
        f"in/{n}.xml": f"<N><NoticePublicationID>{n}</NoticePublicationID>{lot}</N>"
        for n in range(N_FILES)
    }
    return write_dataset(tmp_path_factory.mktemp("bulky"), notice_files=files(contents))


@pytest.fixture
def assert_small_batches(spark, monkeypatch):
    """Return a check on peak ``mapInArrow`` input and output batch sizes, with the whole backlog on a single core."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    def track_sizes(batches, accumulator):
        for batch in batches:
            accumulator.add(batch.nbytes)
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: track_sizes(
                func(track_sizes(batches, peak_input)), peak_output
            ),
            schema,
        )

    def check_batch_sizes() -> None:
        assert 0 < peak_input.value < MOST_BYTES_IN
        assert 0 < peak_output.value < MOST_BYTES_OUT

    peak_input, peak_output = (
        spark.sparkContext.accumulator(0, MaxAccumulatorParam()) for _ in range(2)
    )
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    return check_batch_sizes


def test_files_of_any_size_are_read_without_truncation(spark):
    texts = {
        str(n): "x" * n + "€" * 3 for n in (0, *range(995, 1_025), 2_025, 11_000_000)
    }
    documents_df = make_df(
        spark,
        path=list(texts),
        content=[f"<a><b>{text}</b></a>" for text in texts.values()],
    )
    assert {
        row.path: row.b
        for row in read_xml(documents_df.coalesce(1), {"b": "b"}).collect()
    } == texts


@pytest.mark.parametrize("kind", [pa.string(), pa.binary()])
def test_only_binary_content_uses_declared_encoding_and_only_null_content_is_fetched(
    spark, kind
):
    text = '<?xml version="1.0" encoding="ISO-8859-1"?><a><b>é</b></a>'
    contents = pa.array(
        [text if kind == pa.string() else text.encode("latin-1"), "", None], kind
    )
    documents_df = make_df(
        spark, path=["declared", "empty", "null"], content=contents
    ).coalesce(1)
    rows = read_xml(
        documents_df, {"b": "b"}, lambda path: f"<a><b>{path}</b></a>".encode()
    ).collect()
    assert [(row.b, bool(row.fault)) for row in rows] == [
        ("é", False),
        (None, True),
        ("null", False),
    ]


def test_ingest_uses_bounded_batches(spark, bulky, assert_small_batches):
    assert (
        ingestion.ingest_new_notices(spark, bulky)
        .filter("notice_rows = 1 AND lot_rows = 1")
        .count()
        == N_FILES
    )
    assert_small_batches()


def test_parse_report_uses_bounded_batches(spark, bulky, assert_small_batches):
    assert [
        (row.files, row.lots) for row in ingestion.parse_report(spark, bulky).collect()
    ] == [(N_FILES, N_FILES)]
    assert_small_batches()


def test_ingest_with_added_columns_uses_bounded_batches(
    spark, bulky, assert_small_batches
):
    lots_df = ingestion.ingest_added_columns(spark, bulky)
    assert (
        lots_df.filter(
            f"length(description) = {DESCRIPTION_BYTES} AND landed_at IS NOT NULL"
        ).count()
        == N_FILES
    )
    assert_small_batches()


def test_streaming_ingest_uses_bounded_batches(spark, bulky, assert_small_batches):
    assert (
        stream_notice_files(spark, bulky)
        .filter("outcome = 'stored' AND lot_rows = 1")
        .count()
        == N_FILES
    )
    assert_small_batches()

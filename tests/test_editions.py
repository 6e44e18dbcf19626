import gzip
import hashlib
import io
import tarfile
import tracemalloc
import zipfile
from datetime import UTC, datetime

import pytest

from tendermill.ingestion import editions, queries
from tendermill.sources import files as single_files
from tendermill.sources.archives import describe_package
from tendermill.sources.dataset import Dataset
from tendermill.sources.landing import Landing
from tests import brute_force
from tests.odd_rows import files
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_rows,
    fail_before_marker,
    drop_columns,
    write_dataset,
    write_files,
)


def _make_tar(*members: tuple[str, bytes | None]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.type, entry.size = (
                (tarfile.DIRTYPE, 0)
                if content is None
                else (tarfile.REGTYPE, len(content))
            )
            archive.addfile(entry, io.BytesIO(content or b""))
    return buffer.getvalue()


def _make_zip(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_packages(*packages: tuple[str, int, bytes], year: int = 2026) -> list[dict]:
    return [
        dict(
            package_id=package_id,
            edition=edition,
            fetched_at=datetime(year, 6, day, tzinfo=UTC),
            archive_bytes=data,
        )
        for package_id, (edition, day, data) in enumerate(packages)
    ]


def _make_single_file_packages(*edition_ids: str, year: int = 2026) -> list[dict]:
    return _make_packages(
        *((edition, 1, _make_tar(("a.xml", b"<a/>"))) for edition in edition_ids),
        year=year,
    )


def _read_landed_files(root) -> dict[str, bytes]:
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.glob("landing/**/*.xml")
    }


def test_backfill_files_and_log_match_brute_force(spark, medium, tmp_path):
    expected = brute_force.unpack_editions(medium)
    expected_log = [
        row
        | {
            "size": len(row["content"]),
            "sha256": hashlib.sha256(row["content"]).hexdigest(),
        }
        for row in expected
    ]
    assert_same_rows(
        queries.unpack_edition_packages(spark, medium, str(tmp_path)),
        drop_columns(expected_log, "content"),
    )
    assert _read_landed_files(tmp_path) == {
        row["path"]: row["content"] for row in expected
    }
    assert queries.unpack_edition_packages(spark, medium, str(tmp_path)).isEmpty()


def test_backfill_keeps_latest_fetched_file_and_logs_corrupt_packages(spark, tmp_path):
    # The corrupt archives and the error page are synthetic.
    valid_tar = _make_tar(("lost.xml", b"x"), ("lost_too.xml", b"y"))
    truncated = [
        valid_tar[:1024],
        valid_tar[:1100],
        gzip.compress(valid_tar)[:-4],
        _make_zip(("lost.xml", b"x"))[:-5],
    ]
    bad_crc_zip = _make_zip(("lost.xml", b"x"), ("a.txt", b"good")).replace(
        b"good", b"evil"
    )
    corrupt_archives = [*truncated, b"", b"<html>404</html>", bad_crc_zip]
    packages = _make_packages(
        (
            "202600002",
            9,
            _make_zip(
                ("x/late.xml", b"fetched last"),
                ("a.txt", b""),
                ("LOUD.XML", b""),
                ("dir.xml/", b""),
            ),
        ),
        (
            "202600002",
            1,
            _make_tar(
                ("late.xml", b"fetched first"),
                ("tie.xml", b"lower id"),
                ("folder.xml", None),
            ),
        ),
        (
            "202600002",
            1,
            gzip.compress(
                _make_tar(
                    ("a/tie.xml", b"first"),
                    ("../../tie.xml", b"last"),
                    ("é 1%.xml", b""),
                )
            ),
        ),
        ("202600001", 1, valid_tar),
        ("../outside", 1, valid_tar),
        *(("202600003", 1, data) for data in corrupt_archives),
    )
    landed_files = files({"ojs=202600001/a/b": ""})
    dataset = Dataset(
        spark,
        write_dataset(tmp_path, edition_packages=packages, notice_files=landed_files),
    )
    root = tmp_path / "with space"
    landing = Landing(spark, str(root / "landing"), dataset.read("notice_files"))
    result = editions.backfill(
        dataset.read("edition_packages"), landing, str(tmp_path / "log")
    )
    assert _read_landed_files(root) == {
        "landing/ojs=202600002/late.xml": b"fetched last",
        "landing/ojs=202600002/tie.xml": b"last",
        "landing/ojs=202600002/é 1%.xml": b"",
    }
    assert (result.ingested, result.skipped) == (
        ["202600002", "202600003"],
        ["202600001"],
    )
    assert sorted(
        row["package_id"] for row in collect_rows(result.unreadable) if row["reason"]
    ) == list(range(4, 12))
    assert_same_rows(
        queries.unreadable_packages(spark, str(tmp_path)),
        result.unreadable.filter("package_id > 4"),
    )


def test_backfill_restart_completes_partially_written_edition_range(
    spark, tmp_path, monkeypatch
):
    packages = _make_single_file_packages(
        "202600001", "202600002", "202600003", "202600004"
    )
    packages_df = Dataset(
        spark, write_dataset(tmp_path, edition_packages=packages)
    ).read("edition_packages")
    landing = Landing(spark, str(tmp_path / "landing"))
    fail_before_marker(monkeypatch, "ojs=202600003.finished")
    with pytest.raises(Stopped):
        editions.backfill(
            packages_df, landing, str(tmp_path / "log"), year=2026, first=2, count=2
        )
    (tmp_path / "landing/ojs=202600003/a.xml").write_bytes(b"<")

    result = editions.backfill(
        packages_df, landing, str(tmp_path / "log"), year=2026, first=2, count=2
    )
    assert (result.ingested, result.skipped) == (["202600003"], ["202600002"])
    assert _read_landed_files(tmp_path) == {
        "landing/ojs=202600002/a.xml": b"<a/>",
        "landing/ojs=202600003/a.xml": b"<a/>",
    }


@pytest.mark.parametrize(
    ("landed", "offered", "first", "last"),
    [
        (
            "ojs=202600005/a",
            ["202600004", "202600006", "202600016", "202600027"],
            "202600006",
            "202600026",
        ),
        ("ojs=202500250/a", ["202500251", "202600002"], "202600001", "202600012"),
        ("ojs=202700003/a", ["202600001"], "202700004", "202700013"),
        (
            "ojs=latest/a",
            [f"2026{number:05d}" for number in range(5, 300, 5)],
            "202600001",
            "202600260",
        ),
    ],
)
def test_catch_up_resumes_and_stops_at_expected_editions(
    spark, tmp_path, landed, offered, first, last
):
    tables = {
        "edition_packages": _make_single_file_packages(*offered),
        "notice_files": files({landed: ""}),
    }
    dataset = Dataset(spark, write_dataset(tmp_path, **tables))
    candidates_df = editions.get_candidate_editions(
        dataset.read("edition_packages"), dataset.read("notice_files")
    )
    edition_ids = [str(number) for number in range(int(first), int(last) + 1)]
    assert sorted(map(tuple, candidates_df.collect())) == [
        (edition, attempt, edition in offered)
        for attempt, edition in enumerate(edition_ids, 1)
    ]


def test_catch_up_counts_files_and_is_idempotent(spark, medium, tmp_path):
    attempts = collect_rows(
        queries.catch_up_editions(spark, medium, str(tmp_path)).orderBy("attempt")
    )
    first = attempts[0]["edition"]
    last = attempts[-1]["edition"]
    expected = [
        row
        for row in brute_force.unpack_editions(medium)
        if first <= row["edition"] <= last
    ]
    assert expected and _read_landed_files(tmp_path).keys() == {
        row["path"] for row in expected
    }
    assert all(
        row["files"] == sum(file["edition"] == row["edition"] for file in expected)
        for row in attempts
    )
    assert [row["status"] for row in attempts[-11:]] == ["ingested"] + ["missing"] * 10

    rerun_attempts = collect_rows(
        queries.catch_up_editions(spark, medium, str(tmp_path))
    )
    assert [(row["status"], row["files"]) for row in rerun_attempts] == [
        ("missing", 0)
    ] * 10


def test_catch_up_without_packages_returns_no_rows(spark, empty):
    assert queries.catch_up_editions(spark, empty).isEmpty()


def test_backfill_logs_member_with_invalid_filename_and_writes_other_members(
    spark, tmp_path
):
    too_long_name = "long" * 70 + ".xml"
    packages = _make_packages(
        (
            "202600001",
            1,
            _make_tar(("a.xml", b"a"), (too_long_name, b"x"), ("b.xml", b"b")),
        )
    )
    dataset = Dataset(spark, write_dataset(tmp_path, edition_packages=packages))
    result = editions.backfill(
        dataset.read("edition_packages"),
        Landing(spark, f"{tmp_path}/landing"),
        f"{tmp_path}/log",
    )
    assert _read_landed_files(tmp_path) == {
        "landing/ojs=202600001/a.xml": b"a",
        "landing/ojs=202600001/b.xml": b"b",
    }
    assert [row["member"] for row in collect_rows(result.unstorable)] == [too_long_name]
    assert (
        result.unreadable.isEmpty()
        and queries.unreadable_packages(spark, str(tmp_path)).isEmpty()
    )


def test_catch_up_is_idempotent_when_last_edition_is_unreadable(spark, tmp_path):
    # The error page is synthetic.
    data_dir = write_dataset(
        tmp_path / "data",
        edition_packages=_make_packages(("202600001", 1, b"<html>404</html>")),
    )
    paths_per_run = []
    for _ in range(2):
        queries.catch_up_editions(spark, data_dir, str(tmp_path / "target"))
        paths_per_run.append(set(tmp_path.rglob("*")))
    assert paths_per_run[0] == paths_per_run[1]
    assert (
        spark.read.parquet(
            str(tmp_path / "target/unpack_log/unreadable_packages")
        ).count()
        == 1
    )


def test_describe_package_uses_bounded_memory():
    package = gzip.compress(
        _make_tar(*((f"{i}.xml", bytes(8 << 20)) for i in range(5))), 1
    )
    tracemalloc.start()
    sizes = [member[2] for member in describe_package(package, ".xml")]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [8 << 20] * 5 and peak_bytes < 4 << 20


def test_editions_are_discovered_by_directory_and_listed_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(single_files, "_ROWS_PER_CHUNK", 3)
    paths = [f"landing/ojs=202600007/{i % 2}/{i}.xml" for i in range(10)] + [
        "landing/old/ojs=1/a.xml"
    ]
    write_files(tmp_path, dict.fromkeys(paths, ""))
    (tmp_path / "landing/ojs=202600008").mkdir()
    landing = Landing(spark, str(tmp_path / "landing"))
    assert sorted(row.path for row in landing.outline().collect()) == [
        "landing/ojs=202600007/",
        paths[-1],
    ]
    assert sorted(row.path for row in landing.listing().collect()) == sorted(paths)

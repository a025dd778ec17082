"""Tests for reading delimited files. All input lines, including malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from chargemart.operators import joins
from chargemart.plans.staging import stage_csv_folder
from chargemart.runtime import session_settings
from chargemart.schema import CSV_LAYOUT, FIELD_NAMES
from chargemart.sources.delimited import (
    Layout,
    UnreadableFileError,
    ingest_delimited,
    read_lines,
)
from tests.support import to_sorted_tuples

LINE = "40,male,25.5,1,no,northeast,1000.00"
FIELDS = LINE.split(",")
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
}


def test_stages_every_line_unmodified(spark, tmp_path):
    cases = [
        (LINE, FIELDS, False),
        (LINE, FIELDS, False),
        (LINE + "\r", [*FIELDS[:6], "1000.00\r"], False),
        (
            "4\r0, male ,,1,no,northeast,",
            ["4\r0", " male ", None, "1", "no", "northeast", None],
            False,
        ),
        (LINE + ",extra", [*FIELDS[:6], "1000.00,extra"], True),
        ("40,male", ["40", "male", *[None] * 5], True),
        ("", [None] * 7, True),
        (",,,,,,", [None] * 7, False),
        (
            '"4,0",25.5,1,no,northeast,1',
            ['"4', '0"', "25.5", "1", "no", "northeast", "1"],
            False,
        ),
        ("é" * 50 + LINE[2:], ["é" * 50, *FIELDS[1:]], False),
        ("é" * 51 + LINE[2:], ["é" * 51, *FIELDS[1:]], True),
    ]
    (tmp_path / "a.csv").write_bytes(
        "\n".join(["\ufeffany,header", *(line for line, _, _ in cases)]).encode()
    )
    staged_df = ingest_delimited(spark, str(tmp_path), CSV_LAYOUT).select(
        "row_id", *FIELD_NAMES, "malformed"
    )
    assert to_sorted_tuples(staged_df) == [
        (n, *fields, malformed)
        for n, (_, fields, malformed) in enumerate(cases, start=1)
    ]


@pytest.mark.parametrize(
    ("header_lines", "broadcast_bytes"), [(0, 10_000), (1, 10_000), (25, 0)]
)
def test_numbers_lines_by_file_name_and_position_across_splits(
    spark, tmp_path, monkeypatch, header_lines, broadcast_bytes
):
    monkeypatch.setattr(joins, "TINY_BYTES", broadcast_bytes)
    line_counts = {
        "b.csv": 400,
        "a b.csv": 3,
        "a!.csv": 90,
        "Z+%41.csv": 30,
        "header.csv": 1,
        "empty.csv": 0,
    }
    files = {
        name: [f"{name} {n}" + "x" * (700 * (n == 40)) for n in range(count)]
        for name, count in line_counts.items()
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    with session_settings(
        spark, {**SMALL_SPLITS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lines = to_sorted_tuples(
            read_lines(spark, str(tmp_path), header_lines).select(
                "row_id", "line_no", "line_text"
            )
        )
    expected_lines = [
        entry
        for name in sorted(files)
        for entry in list(enumerate(files[name], start=1))[header_lines:]
    ]
    assert lines == [
        (row_id, *entry) for row_id, entry in enumerate(expected_lines, start=1)
    ]


def test_reads_compressed_file_with_custom_layout_and_encoding(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "a.csv.gz").write_bytes(
        gzip.compress("x|y\nsí|a,b|c\n".encode("latin-1"))
    )
    staged_df = ingest_delimited(
        spark, str(tmp_path), Layout(("x", "y"), delimiter="|"), "ISO-8859-1"
    )
    assert to_sorted_tuples(staged_df.select("row_id", "x", "y", "misshapen")) == [
        (1, "sí", "a,b|c", True)
    ]


def test_folder_without_data_lines_returns_no_rows(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).count() == 0
    (tmp_path / "a.csv").write_text("header\n")
    assert read_lines(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "name", ["_backlog.csv", ".b.csv", "inner/_old/c.csv", "d.csv._COPYING_"]
)
def test_raises_error_naming_files_spark_would_skip(spark, tmp_path, name):
    for allowed_name in ("a.csv", "_SUCCESS", ".DS_Store"):
        (tmp_path / allowed_name).write_text(f"header\n{LINE}\n")
    assert read_lines(spark, str(tmp_path)).count() == 1
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text(f"header\n{LINE}\n")
    with pytest.raises(
        UnreadableFileError, match=f": {'_old' if '/' in name else name}$"
    ):
        read_lines(spark, str(tmp_path))


def test_raises_when_splits_change_between_scans(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{LINE}\n" * 50)
    lines_df = read_lines(spark, str(tmp_path))
    with session_settings(spark, SMALL_SPLITS), pytest.raises(
        PySparkException, match="splits changed"
    ):
        lines_df.collect()


def test_stages_folder_with_specified_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\nsí\n", encoding="latin-1")
    assert (
        stage_csv_folder(spark, str(tmp_path), encoding="ISO-8859-1").first().age
        == "sí"
    )

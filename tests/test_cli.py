import pytest

from chargemart import cli
from chargemart.jobs import JOBS
from chargemart.schema import INSURANCE_LINES, INSURANCE_RAW
from chargemart.sources.store import read_tables
from chargemart.streaming.deliveries import DAILY_REJECT_RATES
from chargemart.streaming.jobs import STREAMS
from tests.odd_tables import EPOCH
from tests.support import to_sorted_tuples, write_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == [*JOBS, *STREAMS]
    assert all(line.endswith(".") for line in lines)


def test_loads_csv_and_runs_report(spark, tmp_path, capsys):
    inbox_dir, store_dir, result_dir = (
        tmp_path / name for name in ("inbox", "store", "result")
    )
    inbox_dir.mkdir()
    # Synthetic test records.
    (inbox_dir / "a.csv").write_text(
        "header\n50,female,30,0,yes,southeast,300\n50,male,30,0,sí\n",
        encoding="latin-1",
    )
    cli.main(
        ["load", str(inbox_dir), "--output", str(store_dir), "--encoding", "ISO-8859-1"]
    )
    assert to_sorted_tuples(
        read_tables(spark, str(store_dir))[INSURANCE_RAW].select("smoker")
    ) == [("sí",), ("yes",)]
    assert "southeast, female, smoker yes: 300.000000" in capsys.readouterr().out

    cli.main(
        ["run", "ranked_segments", "--data", str(store_dir), "--save", str(result_dir)]
    )
    assert "300.000000" in capsys.readouterr().out
    assert spark.read.parquet(str(result_dir)).count() == 1


@pytest.mark.parametrize("flags", [[], ["--show-rows"]])
def test_logs_staged_and_rejected_rows_only_with_show_rows_flag(
    tmp_path, caplog, flags
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("header\nnonsense\n")
    with pytest.raises(SystemExit, match="nothing to load"):
        cli.main(
            [
                *flags,
                "load",
                str(tmp_path / "inbox"),
                "--output",
                str(tmp_path / "store"),
            ]
        )
    assert ("nonsense" in caplog.text) == ("rejected_at" in caplog.text) == bool(flags)


def test_warehouse_load_saves_progress_under_load_id(odd_dir, tmp_path):
    cli.main(
        [
            "run",
            "load_warehouse",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--load-id",
            "monday",
        ]
    )
    assert [
        path.name.partition("-from-")[0] for path in (tmp_path / "_progress").iterdir()
    ] == ["monday-refresh"]


def test_stream_processes_available_inbox_files(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    write_rows(
        inbox_dir / "insurance_lines" / "a.parquet",
        INSURANCE_LINES,
        [("a.csv", 2, "", EPOCH)],
    )
    cli.main(
        [
            "stream",
            "track_reject_rates",
            "--inbox",
            str(inbox_dir),
            "--output",
            store_dir,
        ]
    )
    assert to_sorted_tuples(read_tables(spark, store_dir)[DAILY_REJECT_RATES]) == [
        (EPOCH.date(), 1, 1, 1.0)
    ]


def test_data_dir_without_tables_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="there are no tables"):
        cli.main(["run", "top_segments", "--data", str(tmp_path)])


def test_report_rejects_output_option():
    with pytest.raises(SystemExit, match="--save"):
        cli.main(["run", "top_segments", "--data", "anywhere", "--output", "elsewhere"])

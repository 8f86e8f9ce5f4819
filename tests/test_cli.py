"""End-to-end CLI tests, from raw logs to a package comparison."""

from pathlib import Path

import pytest

from downbeat import cli
from downbeat.sources.logs import DOWNLOADS, UPLOADS
from downbeat.sources.schemas import WEEKLY_METRICS
from tests import example
from tests.support import append_file, make_download, collect_sorted_rows

REFRESH_COMMAND = "refresh --data {0} --warehouse {0}/w --serving {0}/s --store {0}/p --public-base https://files.example"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    append_file(tmp_path, DOWNLOADS, example.DOWNLOADS)
    append_file(tmp_path, UPLOADS, example.UPLOADS)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        [*command.format(tmp_path).split(), "--now", "2024-01-31T12:00"]
    )


def test_pipeline_commands_end_to_end(run, tmp_path, capsys):
    date_args = " --start 2024-01-01 --end 2024-01-31"
    assert run("build --data {0} --warehouse {0}/w" + date_args) == 0
    assert run("test --warehouse {0}/w") == 0
    assert run("freshness --data {0} --warehouse {0}/w") == 1
    assert run("sync all --warehouse {0}/w --serving {0}/s" + date_args) == 0
    assert "weekly_metrics: 7 rows written, 0 rejected" in capsys.readouterr().out
    assert run("repair --warehouse {0}/w --serving {0}/s") == 0
    assert "packages: 0 rows written" in capsys.readouterr().out

    assert (
        run(
            "publish --warehouse {0}/w --store {0}/p --public-base https://files.example"
            + date_args
        )
        == 0
    )
    assert (tmp_path / "p/weekly-downloads/manifest.parquet").is_file()
    assert (
        run("compare alpha BETA --serving {0}/s")
        == run("search _l --serving {0}/s")
        == 0
    )
    output = capsys.readouterr().out
    assert "0.75" in output and "A backport" in output

    append_file(tmp_path, DOWNLOADS, [make_download("beta", "2024-01-16")])
    assert run(REFRESH_COMMAND.replace("refresh", "backfill") + date_args) == 0
    assert (
        run("mirror --store {0}/p --public-base https://files.example --copy {0}/c")
        == 0
    )
    assert (
        run("build --data {0} --warehouse {0}/w")
        == run("unused --warehouse {0}/w --serving {0}/s")
        == 0
    )
    backfill_output, mirror_output, unused_output = capsys.readouterr().out.splitlines()
    assert (backfill_output, mirror_output) == (
        "Delivered weeks from 2024-01-15 to 2024-01-22",
        "Imported 5 files",
    )
    assert "packages/version=000000" in unused_output


def test_query_and_stream_commands_write_output(spark, run, tmp_path):
    assert run("query weekly_leaderboard --data {0} --out {0}/board") == 0
    assert spark.read.parquet(f"{tmp_path}/board").count() == len(example.WEEKLY) - 1
    assert run("stream weekly-metrics --data {0} --root {0}/job --out {0}/metrics") == 0
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/metrics"))
        == example.METRICS
    )


def test_reports_run_from_warehouse_without_raw_logs(spark, run, tmp_path, caplog):
    run("build --data {0} --warehouse {0}/w --start 2024-01-01 --end 2024-01-31")
    assert (
        run(
            "query build_weekly_metrics --data {0}/gone --from-warehouse {0}/w --out {0}/metrics"
        )
        == 0
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/metrics"))
        == example.METRICS
    )
    assert run("query lookalike_names --data {0}/gone --from-warehouse {0}/w") == 0
    assert run("query trending_packages --data {0}/gone --from-warehouse {0}/w") == 0
    assert "The warehouse lacks 22 of the weeks from 2023-07-31" in caplog.text


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "build --data {0} --warehouse {0}/w --end 2024-02-05",
            "after the current week",
        ),
        ("build --data {0} --warehouse {0}/w --target ../prod", "not a target name"),
        (f"{REFRESH_COMMAND} --start 2024-01-04 --end 2024-01-03", "before start date"),
        (f"{REFRESH_COMMAND} --start 2024-1-4", "not a date"),
        ("sync everything --warehouse {0}/w --serving {0}/s", "invalid choice"),
        ("export --warehouse {0}/w", "give --url"),
        ("test --warehouse {0}/w", "has not been built"),
        ("compare alpha --serving {0}/s --time-range never", "invalid choice"),
        ("search alpha --serving {0}/s", "nothing has been synced"),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    run, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit, match="2"):
        run(command)
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.glob("[wsp]"))


def test_every_query_is_listed_and_documented(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert descriptions.keys() == cli.QUERIES.keys()
    assert [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in query_docs
    ] == []

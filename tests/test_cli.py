import pytest
from pyspark.errors import ParseException

from tests.rows import values, write_feeds
from tillhouse import cli, registry
from tillhouse.analytics.questions import REPORTS
from tillhouse.warehouse.storage import read_star


def test_list_shows_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(registry.queries())
    assert all(line.endswith(".") for line in lines)


def test_query_saves_full_result(spark, tmp_path, folder):
    feed_dir = write_feeds(tmp_path, stg_sales=[{"gross_revenue": -1}])
    assert (
        cli.main(
            [
                "query",
                "--name",
                "dq_negative_revenue",
                "--feeds",
                feed_dir,
                "--save-to",
                folder,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(folder)) == [(1,)]


def test_build_and_reload_respect_calendar_option(spark, tmp_path, folder):
    sale = {"sale_date": "2026-02-03"}
    options = [
        "--feeds",
        write_feeds(tmp_path, stg_sales=[sale]),
        "--warehouse",
        folder,
    ]
    options += ["--calendar", "2026-01-01:2026-12-31"]
    assert cli.main(["build", *options, "--formats", "parquet"]) == 0
    write_feeds(tmp_path, stg_sales=[sale, sale])
    assert cli.main(["reload", *options, "--batches", "BATCH_2026-02"]) == 0
    assert (
        values(read_star(spark, folder).sales("month_name"), "month_name")
        == ["February"] * 2
    )


def test_warehouse_query_accepts_only_reports_and_read_only_sql(
    spark, tmp_path, folder, capsys
):
    cli.main(
        [
            "build",
            "--feeds",
            write_feeds(tmp_path),
            "--warehouse",
            folder,
            "--formats",
            "parquet",
        ]
    )
    write_feeds(tmp_path, stg_sales=[], stg_stores=[])
    for query_args in (
        ["--name", "top_stores"],
        ["--sql", "SELECT * FROM fact_sales JOIN dim_store USING (store_key)"],
    ):
        assert cli.main(["query", "--warehouse", folder, *query_args]) == 0
        assert "Main Street" in capsys.readouterr().out
    assert REPORTS.keys() <= registry.queries().keys()
    with pytest.raises(ValueError, match="no report dq_gate"):
        cli.main(["query", "--warehouse", folder, "--name", "dq_gate"])
    with pytest.raises(ParseException):
        cli.main(
            [
                "query",
                "--warehouse",
                folder,
                "--sql",
                "INSERT INTO dim_store SELECT * FROM dim_store",
            ]
        )
    with pytest.raises(SystemExit):
        cli.main(["query", "--name", "top_stores"])


def test_incremental_load_warns_beyond_calendar_range(spark, tmp_path, folder, capsys):
    cli.main(
        [
            "increment",
            "--feeds",
            write_feeds(tmp_path),
            "--warehouse",
            folder,
            "--through",
            "2026-01-01",
        ]
    )
    assert "extend --calendar" in capsys.readouterr().err


def test_quality_gate_failure_sets_exit_code(spark, tmp_path, folder, capsys):
    feed_dir = write_feeds(tmp_path, stg_sales=[{"src_txn_id": None}])
    assert (
        cli.main(["gated-load", "--feeds", feed_dir, "--warehouse", folder])
        == cli.EXIT_GATE_FAILED
    )
    assert "null_txn_id" in capsys.readouterr().err


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["build", "--feeds", "somewhere"])
    assert "--warehouse" in capsys.readouterr().err

"""CLI tests that run in the test Spark session against the smallest export."""

from __future__ import annotations

import pytest

from tidegate import cli
from tidegate.sources import landing


@pytest.fixture
def folder(data_folder) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture
def tidegate(spark, folder, tmp_path, capsys):
    def run_cli(command: str, *options: str) -> tuple[int, str]:
        common_args = [
            "--store",
            str(tmp_path / "store"),
            "--contract",
            f"{folder}/contract_columns.parquet",
        ]
        exit_code = cli.main([command, *common_args, *options], spark)
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else captured.out

    return run_cli


def test_health_report_includes_loaded_batch(tidegate, folder):
    source_args = ["--source", f"{folder}/market_orders.parquet"]
    exit_code, output = tidegate(
        "run-batch", *source_args, "--initial-start", "2026-04-25T07:00+07:00"
    )
    totals = dict(line.split("=") for line in output.splitlines())
    assert exit_code == 0 and int(totals["loaded_count"]) > 0
    assert totals["window_start"] == "2026-04-25 00:00:00+00:00" and totals["batch_id"]

    exit_code, output = tidegate("show-health", "--days", "2")
    header, row = (line.split("\t") for line in output.splitlines())
    assert exit_code == 0
    assert (
        dict(zip(header, row, strict=True))["loaded_record_count"]
        == totals["loaded_count"]
    )


def test_repair_loads_rows_behind_watermarks_and_is_idempotent(tidegate, folder):
    options = [
        "--source",
        f"{folder}/market_orders.parquet",
        "--initial-start",
        "2026-04-25T00Z",
    ]
    assert tidegate("run-sources", *options)[0] == 0
    first_run, second_run = (tidegate("repair", *options) for _ in range(2))
    assert first_run[0] == 0 and "batch_count=0" not in first_run[1]
    assert second_run[0] == 0 and "batch_count=0" in second_run[1]


def test_load_files_is_idempotent(spark, tidegate, folder, tmp_path):
    feed_df = spark.read.parquet(f"{folder}/order_feed.parquet")
    landing_path = str(tmp_path / "landing")
    landing.write_deliveries(feed_df, landing_path)
    first_run, second_run = (
        tidegate("load-files", "--landing", landing_path) for _ in range(2)
    )
    assert first_run == second_run
    assert f"extracted_count={feed_df.count()}\n" in first_run[1]


def test_failure_exits_with_code_1_and_redacts_third_party_messages(tidegate, folder):
    source_args = ["--source", f"{folder}/market_orders.parquet"]
    exit_code, output = tidegate(
        "run-batch", *source_args, "--initial-start", "2026-01-01T00:00"
    )
    assert exit_code == 1 and output.endswith(
        "error=ValueError: initial_start needs a time zone\n"
    )
    exit_code, output = tidegate("profile", "--source", f"{folder}/absent.parquet")
    assert exit_code == 1 and output.endswith("error=AnalysisException\n")

"""Test the two report-publishing jobs and the CLI that runs all jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_matches_sql,
    write_stream_input,
    collect_rows,
    make_posting_request,
    read_published_rows,
)
from tillbook.cli import main
from tillbook.plans.bank import reports as bank_reports
from tillbook.plans.shop import reports as shop_reports
from tillbook.sources import Tables
from tillbook.sources.versions import read_version


@pytest.mark.parametrize(
    ("reports", "prefix", "count"),
    [(bank_reports, "bank_", 18), (shop_reports, "sales_", 15)],
)
def test_published_reports_match_reference_sql(
    spark, any_dir, out_dir, reports, prefix, count
):
    row_counts = dict(collect_rows(reports.publish_reports(spark, any_dir, out_dir)))
    assert len(row_counts) == count
    published_tables = Tables.open(spark, out_dir)
    for name, row_count in row_counts.items():
        assert_matches_sql(
            published_tables[name], getattr(reports, name.removeprefix(prefix)), any_dir
        )
        assert published_tables[name].count() == row_count


def test_restart_writes_only_missing_reports(spark, awkward_dir, out_dir):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        failing_df = spark.range(1).select(
            raise_error("stopped on purpose").cast("long").alias("n")
        )
        patch.setattr(
            "tillbook.bank.reports.total_balance", lambda accounts: failing_df
        )
        bank_reports.publish_reports(spark, awkward_dir, out_dir)
    assert read_version(spark, out_dir).number == 0
    success_markers = set(Path(out_dir).glob("*/*/_SUCCESS"))
    assert len(success_markers) == 17

    for _ in range(2):
        assert (
            dict(
                collect_rows(bank_reports.publish_reports(spark, awkward_dir, out_dir))
            )["bank_total_balance"]
            == 1
        )
    (new_marker,) = set(Path(out_dir).glob("*/*/_SUCCESS")) - success_markers
    assert (
        new_marker.parts[-3] == "bank_total_balance"
        and read_version(spark, out_dir).number == 1
    )

    main(
        [
            "bank",
            "publish-reports",
            "--input",
            awkward_dir,
            "--output",
            out_dir,
            "--top",
            "2",
        ]
    )
    assert len(read_published_rows(spark, out_dir, "bank_top_withdrawals")) == 2


def test_cli_prints_or_publishes_report_with_typed_options(
    spark, extracts, out_dir, capsys
):
    data_dir = extracts(bank_transactions=[(1, 1, "2020-05-05", 12.5, "Deposit")])
    command = [
        "bank",
        "deposits-in-period",
        "--input",
        data_dir,
        "--start",
        "2020-05-05",
    ]
    main(command)
    assert "12.50" in capsys.readouterr().out
    main([*command, "--output", out_dir])
    assert read_published_rows(spark, out_dir, "deposits_in_period") == [(12.5,)]


def test_cli_reads_rule_overrides_from_file(spark, extracts, out_dir, tmp_path):
    data_dir = extracts(
        bank_transactions=[{"transaction_id": 1, "transaction_type": "Purchase"}]
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            {"bank_transactions": {"allowed": {"transaction_type": ["Deposit"]}}}
        )
    )
    main(
        [
            "quality",
            "check-domains",
            "--input",
            data_dir,
            "--rules",
            str(rules_path),
            "--output",
            out_dir,
        ]
    )
    violations = read_published_rows(spark, out_dir, "check_domains")
    assert violations == [("bank_transactions", "transaction_type", "not_listed", 1)]


def test_cli_stream_processes_available_input_and_stops(
    spark, extracts, out_dir, tmp_path
):
    write_stream_input(
        tmp_path, "posting_requests", [make_posting_request(1, 1, "Deposit", 5)]
    )
    data_dir = extracts(accounts=[{"account_id": 1, "balance": 1}])
    path_args = ["--input", data_dir, "--inbox", str(tmp_path), "--output", out_dir]
    main(["stream", "start-posting", *path_args])
    assert read_published_rows(spark, out_dir, "balances", "account_id", "balance") == [
        (1, 6)
    ]


def test_cli_reports_usage_error_for_missing_options(capsys):
    with pytest.raises(SystemExit):
        main(["bank", "monthly-statement", "--input", "anywhere", "--account-id", "1"])
    assert "--year, --month" in capsys.readouterr().err

"""Tests for bank reports, estimates and anomaly ranking beyond what the SQL comparisons cover."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import (
    get_final_plan,
    collect_rows,
    read_extract,
    run_sql,
    arrow_to_tuples,
)
from tillbook.bank.analytics import approx_amount_quantiles
from tillbook.plans.bank import analytics, balances, reports


def test_literal_balance_rule_also_subtracts_deposits(spark, extracts):
    input_dir = extracts(
        bank_transactions=[(1, 1, None, 100, "Deposit"), (2, 1, None, 30, "Withdrawal")]
    )
    assert collect_rows(balances.account_balance(spark, input_dir, 1)) == [
        (1, -130, 70)
    ]
    assert collect_rows(balances.account_balance(spark, input_dir, 2)) == [
        (2, None, None)
    ]


def test_monthly_statement_resets_running_balance_and_prunes_partitions(
    spark, extracts, out_dir
):
    withdrawals = [
        (9, "2024-01-31", 10),
        (4, "2024-02-01", 7),
        (3, "2024-02-01", 5),
        (1, "2024-02-29", None),
    ]
    input_dir = extracts(
        bank_transactions=[
            (key, 1, day, amount, "Withdrawal") for key, day, amount in withdrawals
        ]
    )
    statement_df = balances.monthly_statement(spark, input_dir, 1, 2024, 2)
    assert collect_rows(statement_df, "transaction_id", "running_balance") == [
        (3, -5),
        (4, -12),
        (1, -12),
    ]

    balances.monthly_statements(spark, input_dir, out_dir)
    issued_df = balances.issued_statement(spark, out_dir, 1, 2024, 2)
    assert collect_rows(issued_df) == collect_rows(statement_df)
    assert "PartitionFilters: [isnotnull(statement_month" in get_final_plan(issued_df)


def test_large_withdrawal_thresholds_are_exclusive(spark, extracts):
    withdrawals = [
        (key, 1, None, amount, "Withdrawal")
        for key, amount in enumerate([500, 501, 501, 501])
    ]
    input_dir = extracts(accounts=[(1,)], bank_transactions=withdrawals)
    assert collect_rows(reports.frequent_large_withdrawals(spark, input_dir)) == []
    assert collect_rows(
        reports.frequent_large_withdrawals(spark, input_dir, above=Decimal("499.99"))
    ) == [(1, 4)]
    assert collect_rows(
        reports.frequent_large_withdrawals(spark, input_dir, more_than=2)
    ) == [(1, 3)]


def test_top_withdrawals_are_ordered_without_full_sort(spark, extracts):
    rows = [
        (key, 1, None, amount, "Withdrawal")
        for key, amount in enumerate([None, 5, -9, 70, 5])
    ]
    top_df = reports.top_withdrawals(spark, extracts(bank_transactions=rows))
    assert collect_rows(top_df, "transaction_id") == [(3,), (1,), (4,), (2,), (0,)]
    assert "TakeOrderedAndProject" in get_final_plan(top_df)


def test_reports_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(account_id,1)" in get_final_plan(
        reports.account_transactions(spark, sample_dir)
    )
    assert "ReadSchema: struct<account_id:bigint>" in get_final_plan(
        reports.busiest_branch(spark, sample_dir)
    )


def test_active_customer_estimates_are_close_to_exact_counts(spark, any_dir):
    sql = """
        SELECT branch_location, date_trunc('month', transaction_date)::DATE AS month,
            count(DISTINCT customer_id)
        FROM bank_transactions JOIN accounts USING (account_id) JOIN branches USING (branch_id)
        WHERE branch_location IS NOT NULL AND transaction_date IS NOT NULL
            AND customer_id IS NOT NULL
        GROUP BY GROUPING SETS ((branch_location, month), (branch_location), (month))
    """
    exact = {row[:2]: row[2] for row in arrow_to_tuples(run_sql(any_dir, sql))}
    estimates = collect_rows(analytics.approx_active_customers(spark, any_dir))
    assert len(estimates) == len(exact)
    assert all(
        abs(row[2] - exact[row[:2]]) <= max(1, 0.05 * exact[row[:2]])
        for row in estimates
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    amounts_by_type = defaultdict(list)
    for row in read_extract(any_dir, "bank_transactions"):
        if row["amount"] is not None:
            amounts_by_type[row["transaction_type"]].append(row["amount"])
    estimates = collect_rows(analytics.approx_amount_quantiles(spark, any_dir))
    assert {row[:2] for row in estimates} == {
        (transaction_type, p)
        for transaction_type in amounts_by_type
        for p in (50, 90, 95, 99)
    }
    for transaction_type, percentile, count, amount in estimates:
        sorted_amounts = sorted(amounts_by_type[transaction_type])
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = 1 + 0.001 * count
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_amount_quantiles_stay_accurate_when_merging_many_full_sketches(
    spark, small_slices
):
    num_rows = 3_000_017
    amount_expr = f"CAST(id * 1000003 % {num_rows} * 0.01 AS decimal(15, 2)) AS amount"
    ledger_df = spark.range(0, num_rows, numPartitions=40).selectExpr(
        "'Deposit' transaction_type", amount_expr
    )
    for _, percentile, count, amount in collect_rows(
        approx_amount_quantiles(ledger_df)
    ):
        assert count == num_rows
        assert abs(int(amount * 100) - num_rows * percentile / 100) <= 0.001 * num_rows


def test_anomaly_ranking_flags_injected_anomalies_but_not_high_volume(spark, extracts):
    rng = Random(4)

    def generate_transactions(
        account_id, num_withdrawals=12, withdrawal_amount=80, withdrawal_days=700
    ):
        for transaction_type, count, median_amount, span_days in (
            ("Deposit", num_withdrawals, 100, 700),
            ("Withdrawal", num_withdrawals, withdrawal_amount, withdrawal_days),
        ):
            for _ in range(count):
                day = date(2023, 1, 1) + timedelta(rng.randrange(span_days))
                yield account_id, day, int(
                    median_amount * rng.lognormvariate(0, 0.6)
                ) + 1, transaction_type

    transactions = [
        row
        for account_id in range(200)
        for row in generate_transactions(account_id, rng.randrange(8, 16))
    ]
    transactions += [
        *generate_transactions(200, withdrawal_amount=4000),
        *generate_transactions(201, withdrawal_days=5),
        *generate_transactions(202),
    ]
    transactions += [
        (202, date(2024, 1, 1), 90_000, "Withdrawal"),
        *generate_transactions(203, num_withdrawals=3000),
    ]
    input_dir = extracts(
        accounts=[(key,) for key in range(205)],
        bank_transactions=[(key, *row) for key, row in enumerate(transactions)],
    )
    ranked = analytics.unusual_accounts(spark, input_dir).collect()
    by_account = {row.account_id: row for row in ranked}
    assert {row.account_id for row in ranked[:3]} == {200, 201, 202}
    assert (by_account[201].main_reason, by_account[202].main_reason) == (
        "burst",
        "single_spike",
    )
    assert by_account[203].anomaly_rank > 10
    assert (by_account[204].anomaly_score, by_account[204].main_reason) == (0, None)


def test_every_account_gets_a_finite_anomaly_score(spark, any_dir):
    ranked = collect_rows(
        analytics.unusual_accounts(spark, any_dir), "account_id", "anomaly_score"
    )
    assert sorted(key for key, _ in ranked) == sorted(
        r["account_id"] for r in read_extract(any_dir, "accounts")
    )
    scores = [score for _, score in ranked]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < 1e6 for score in scores
    )


def test_duplicate_transactions_include_rows_with_nulls(spark, samples):
    flags = collect_rows(
        analytics.double_bookings(spark, str(samples / "sf0.1")), "uncertain"
    )
    assert (len(flags), flags.count((True,))) == (1209, 14)


def test_overdraft_period_spans_inactive_days_and_ends_at_zero_balance(spark, extracts):
    transactions = [
        (1, 50, "Withdrawal"),
        (4, 100, "Purchase"),
        (6, 150, "Deposit"),
        (30, 1, "Transfer"),
    ]
    input_dir = extracts(
        accounts=[{"account_id": 1, "overdraft_limit": 50}],
        bank_transactions=[
            (day, 1, date(2025, 1, day), *rest) for day, *rest in transactions
        ],
    )
    assert sorted(collect_rows(balances.overdraft_spells(spark, input_dir))) == [
        (1, date(2025, 1, 1), date(2025, 1, 5), False, 5, -150, 2),
        (1, date(2025, 1, 30), date(2025, 2, 1), True, 3, -1, 0),
    ]

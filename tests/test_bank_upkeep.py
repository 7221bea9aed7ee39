"""Tests for the output of the bank's loading, cleaning and maintenance jobs."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    make_request,
    sort_nulls_first,
    collect_rows,
    read_published_rows,
    collect_sorted_rows,
)
from tillbook.bank.accounts import assign_branches
from tillbook.bank.rules import BANK_RULES
from tillbook.plans.bank import upkeep
from tillbook.plans.quality import checks
from tillbook.sources import Release, Tables
from tillbook.sources.schemas import BANK_TABLES, get_column_names


def test_load_routes_every_row_to_table_or_quarantine(spark, awkward_dir, out_dir):
    for _ in range(2):
        upkeep.load_tables(spark, awkward_dir, out_dir)
    for name in BANK_TABLES:
        rejected = read_published_rows(
            spark, out_dir, f"{name}_quarantine", *get_column_names(name)
        )
        assert sort_nulls_first(
            read_published_rows(spark, out_dir, name) + rejected
        ) == read_published_rows(spark, awkward_dir, name)
    for check in (
        checks.check_domains,
        checks.check_unique_keys,
        checks.check_references,
    ):
        assert check(spark, out_dir, BANK_RULES).isEmpty()


@pytest.fixture
def namesakes(extracts):
    return extracts(
        bank_customers=[(1, "A", "B"), (2, "A", "B"), (3,), (4,), (5, "a", "B")],
        accounts=[
            (10, 2, None, 5, None),
            (11, 1, None, 6, ""),
            (12, 99, None, 7, "Active"),
        ],
        bank_transactions=[(20, 10, None, 1), (21, 10, "2024-01-01", 1)],
    )


def test_cleaning_writes_full_tables_and_is_idempotent(spark, namesakes, out_dir):
    upkeep.clean_tables(spark, namesakes, out_dir, today=date(2030, 1, 2))
    assert read_published_rows(spark, out_dir, "bank_customers", "customer_id") == [
        (1,),
        (3,),
        (5,),
    ]
    assert read_published_rows(spark, out_dir, "accounts", "account_status") == [
        ("",),
        ("Active",),
        ("Active",),
    ]
    dates = read_published_rows(
        spark, out_dir, "bank_transactions", "transaction_id", "transaction_date"
    )
    assert dates == [(20, date(2030, 1, 2)), (21, date(2024, 1, 1))]
    assert read_published_rows(
        spark, out_dir, "orphaned_accounts", "account_id", "kept_id"
    ) == [(10, 1)]
    assert upkeep.clean_tables(spark, out_dir).isEmpty()


def test_cleaning_raises_on_removing_protected_account_owner(spark, namesakes, out_dir):
    with pytest.raises(ValueError, match="own accounts"):
        upkeep.clean_tables(spark, namesakes, out_dir, protect_owners=True)


def test_customer_merge_preserves_accounts_and_is_idempotent(spark, namesakes, out_dir):
    upkeep.merge_duplicate_customers(spark, namesakes, out_dir)
    assert read_published_rows(spark, out_dir, "merged_customer_ids") == [
        (2, 1),
        (4, 3),
    ]
    owners = read_published_rows(
        spark, out_dir, "accounts", "account_id", "customer_id", "balance"
    )
    assert owners == [(10, 1, 5), (11, 1, 6), (12, 99, 7)]
    assert set(
        collect_rows(upkeep.merge_duplicate_customers(spark, out_dir), "moved_accounts")
    ) == {(0,)}


def test_open_accounts_applies_defaults_only_to_omitted_columns(
    spark, extracts, out_dir
):
    input_dir = extracts(
        bank_customers=[(1,)],
        accounts=[(7, 1)],
        bank_changes=[
            make_request(
                1,
                "open_account",
                customer_id=1,
                omitted_columns=["balance", "created_at"],
            ),
            make_request(2, "open_account", customer_id=2),
            make_request(3, "open_account", account_type="savings"),
            make_request(4, "open_account", account_status="Closed"),
            make_request(5, "open_account", omitted_columns=[]),
        ],
    )
    for _ in range(2):
        upkeep.open_accounts(spark, [out_dir, input_dir], out_dir)
    assert read_published_rows(spark, out_dir, "accounts")[1:] == [
        (8, 1, None, 0, None, date(2025, 1, 1), None, None),
        (9, None, None, None, None, None, None, None),
    ]
    reasons = read_published_rows(spark, out_dir, "refused_openings", "seq", "reason")
    assert reasons == [(2, "unknown_customer"), (3, "bad_type"), (4, "bad_status")]


def test_backfill_updates_only_branch_id_of_accounts_in_range(spark, any_dir):
    before = read_published_rows(spark, any_dir, "accounts")
    after = collect_sorted_rows(upkeep.assign_branches(spark, any_dir))
    assert [row[:6] + row[7:] for row in after] == [row[:6] + row[7:] for row in before]
    for old, new in zip(before, after):
        assert new[6] in (range(1, 6) if 83 <= new[0] <= 122 else [old[6]])


def test_branch_assignment_is_uniform_independent_and_deterministic(spark):
    accounts_df = spark.range(10_001).selectExpr(
        "id AS account_id", "CAST(NULL AS bigint) AS branch_id"
    )

    def get_branch_ids(df, seed):
        return [
            branch
            for _, branch in collect_sorted_rows(
                assign_branches(df, 0, 10_000, 5, seed)
            )
        ]

    branch_ids = get_branch_ids(accounts_df, 0)
    pair_counts = Counter(zip(branch_ids, branch_ids[1:]))
    assert len(pair_counts) == 25 and all(
        320 < count < 480 for count in pair_counts.values()
    )
    assert (
        get_branch_ids(accounts_df.repartition(7).filter("account_id < 500"), 0)
        == branch_ids[:500]
    )
    assert get_branch_ids(accounts_df, 1) != branch_ids


def test_schema_evolution_reads_added_columns_as_null_for_existing_accounts(
    spark, extracts, out_dir
):
    tables = Tables.open(
        spark, extracts(accounts=[{"account_id": k, "branch_id": 5} for k in (1, 2)])
    )
    old_df, new_df = (
        tables["accounts"].filter(f"account_id = {key}") for key in (1, 2)
    )
    release = Release(tables, out_dir)
    release.replace("accounts", old_df.drop("branch_id", "overdraft_limit"))
    release.commit()
    for _ in range(2):
        evolved_df = upkeep.add_account_columns(spark, out_dir, new_df)
        assert evolved_df.dtypes == new_df.dtypes
        assert collect_sorted_rows(evolved_df, "account_id", "branch_id") == [
            (1, None),
            (2, 5),
        ]

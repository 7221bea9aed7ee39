"""Jobs that load, clean and maintain the bank's customers and accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.bank import accounts, cleaning, loading
from tillbook.bank.rules import BANK_RULES
from tillbook.operators.constraints import Rules
from tillbook.plans import workflows
from tillbook.plans.bank import steps
from tillbook.settings import BUSINESS_DATE
from tillbook.sources import Folders, Release, Tables, open_release, read_tables
from tillbook.sources.workspace import materialize

# Account id range for the branch backfill, and the number of branches to sample from.
BACKFILL_FIRST_ID = 83
BACKFILL_LAST_ID = 122
BACKFILL_BRANCHES = 5


def load_tables(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    rules: Rules = BANK_RULES,
) -> DataFrame:
    """Load the four raw extracts, publishing the valid rows and quarantining the rest."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        return workflows.load_extracts(release, rules, loading.classify_rows)


def fill_status(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the accounts with missing statuses set to active."""
    return cleaning.fill_missing_statuses(*read_tables(spark, data_dir, "accounts"))


def fill_dates(
    spark: SparkSession, data_dir: Folders, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the ledger with missing dates set to ``today``."""
    return cleaning.fill_missing_dates(
        *read_tables(spark, data_dir, "bank_transactions"), today
    )


def dedupe_customers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Deduplicate customers by name, keeping the record with the lowest id."""
    (customers,) = read_tables(spark, data_dir, "bank_customers")
    return cleaning.drop_duplicate_customers(
        customers, cleaning.find_duplicate_customers(customers)
    )


def clean_tables(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    today: date = BUSINESS_DATE,
    protect_owners: bool = False,
) -> DataFrame:
    """Fill missing statuses and dates, deduplicate customers, and return a log of the changes.

    Accounts whose owner is removed are written to ``orphaned_accounts``. With ``protect_owners``,
    any such account fails the run instead, like a foreign key constraint.
    """
    with open_release(spark, data_dir, out_dir) as (tables, release):
        customers = tables["bank_customers"]
        ledger = tables["bank_transactions"]
        duplicates = materialize(cleaning.find_duplicate_customers(customers))
        orphaned_accounts = cleaning.find_accounts_of_duplicates(
            tables["accounts"], duplicates
        )
        if protect_owners and not orphaned_accounts.isEmpty():
            raise ValueError(
                "duplicate customers own accounts; merge them before cleaning"
            )
        release.replace("bank_transactions", cleaning.fill_missing_dates(ledger, today))
        release.replace(
            "bank_customers", cleaning.drop_duplicate_customers(customers, duplicates)
        )
        release.replace("accounts", cleaning.fill_missing_statuses(tables["accounts"]))
        release.replace("orphaned_accounts", orphaned_accounts)
        cleaning_log = cleaning.build_cleaning_log(
            tables["accounts"], ledger, duplicates, today
        )
        release.replace("cleaning_log", cleaning_log)
        return release.commit()["cleaning_log"]


def merge_duplicate_customers(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate customers and reassign their accounts to the surviving record."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        customers = tables["bank_customers"]
        release.replace(
            "merged_customer_ids", cleaning.find_duplicate_customers(customers)
        )
        duplicates = release.read_back("merged_customer_ids")
        updated_accounts = cleaning.reassign_accounts(tables["accounts"], duplicates)
        release.replace("accounts", updated_accounts.drop("moved"))
        release.replace(
            "bank_customers", cleaning.drop_duplicate_customers(customers, duplicates)
        )
        return cleaning.summarize_customer_merges(
            release.commit()["bank_customers"], duplicates, updated_accounts
        )


def open_accounts(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Open the requested accounts with new ids, using defaults for omitted fields."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        release.append(
            "accounts", steps.open_accounts(release, tables["bank_changes"], strict)
        )
        opened_accounts = release.commit()["opening_outcomes"].filter(
            "account_id IS NOT NULL"
        )
        return opened_accounts.select("seq", "account_id", *accounts.REQUEST_COLUMNS)


def set_overdraft(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Merge overdraft limit changes into the accounts, and return the updated table.

    Each account's latest request is recorded, so replaying a feed never overwrites a newer limit.
    """
    with open_release(spark, data_dir, out_dir) as (tables, release):
        updated_accounts = steps.apply_overdraft_limits(
            release, tables["accounts"], tables["bank_changes"]
        )
        release.replace("accounts", updated_accounts)
        return release.commit()["accounts"]


def assign_branches(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    first_id: int = BACKFILL_FIRST_ID,
    last_id: int = BACKFILL_LAST_ID,
    branches: int = BACKFILL_BRANCHES,
    seed: int = 0,
) -> DataFrame:
    """Backfill a random branch for each account in an id range, and return all accounts."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        updated_accounts = accounts.assign_branches(
            tables["accounts"], first_id, last_id, branches, seed
        )
        release.replace("accounts", updated_accounts)
        return release.commit()["accounts"]


def add_account_columns(
    spark: SparkSession, data_dir: str, new_accounts: DataFrame | None = None
) -> DataFrame:
    """Evolve the published accounts schema in place, adding the branch and overdraft columns.

    No data files are rewritten; existing rows read as null in the new columns. Any ``new_accounts``
    must have the full schema, and are appended in the same version unless their id already exists.
    """
    tables = Tables.open(spark, data_dir)
    release = Release(tables, data_dir)
    release.add_columns("accounts", accounts.ADDED_FIELDS)
    if new_accounts is not None:
        release.append(
            "accounts", new_accounts.join(tables["accounts"], "account_id", "left_anti")
        )
    return release.commit()["accounts"]

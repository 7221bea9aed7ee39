"""Missing value imputation and duplicate detection for bank data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
)

from tillbook.bank.rules import ACTIVE
from tillbook.functions.money import TOTAL_TYPE, coalesce_zero
from tillbook.functions.text import match_form
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_join
from tillbook.operators.stacking import union_with_label

NAME_COLUMNS = ["first_name", "last_name"]

# Two records belong to the same person if they match on all columns of any one of these keys.
IDENTITY_MATCH_KEYS = (["email"], ["phone_number"], [*NAME_COLUMNS, "address"])


def fill_missing_statuses(accounts: DataFrame) -> DataFrame:
    """Default null account statuses to active."""
    return accounts.fillna({"account_status": ACTIVE})


def fill_missing_dates(transactions: DataFrame, today: date) -> DataFrame:
    """Default null transaction dates to ``today``."""
    return transactions.withColumn(
        "transaction_date", coalesce("transaction_date", lit(today))
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Find groups of transactions that are identical except for their ids.

    Comparisons are null-safe. Candidates are selected by account, date and amount, and only those
    are compared on all columns. A group with a null in any of the three may be a false positive
    and is flagged ``uncertain``.
    """
    blocking_keys = ["account_id", "transaction_date", "amount"]
    duplicate_keys = transactions.groupBy(*blocking_keys).count().filter("count > 1")
    excess_amount = col("amount") * (col("booking_count") - 1)
    return (
        skew_join(
            transactions, duplicate_keys, blocking_keys, "left_semi", match_nulls=True
        )
        .groupBy(*blocking_keys, "transaction_type", "description")
        .agg(
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
            count("*").alias("booking_count"),
        )
        .filter("booking_count > 1")
        .withColumn("excess_amount", excess_amount.cast(TOTAL_TYPE))
        .withColumn(
            "uncertain", expr(" OR ".join(f"{name} IS NULL" for name in blocking_keys))
        )
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate ``customer_id`` to ``kept_id``, the lowest id with the same name.

    Names are matched with exact, null-safe equality.
    """
    duplicate_names = (
        customers.groupBy(*NAME_COLUMNS)
        .agg(F.min("customer_id").alias("kept_id"), count("*").alias("records"))
        .filter("records > 1")
    )
    matched = skew_join(customers, duplicate_names, NAME_COLUMNS, match_nulls=True)
    return matched.filter("customer_id != kept_id").select("customer_id", "kept_id")


def drop_duplicate_customers(customers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the customer records listed in ``duplicates``."""
    return customers.join(duplicates, "customer_id", "left_anti")


def find_accounts_of_duplicates(
    accounts: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Find the accounts that deduplication would orphan, along with the owner's ``kept_id``."""
    return skew_join(accounts, duplicates, "customer_id")


def reassign_accounts(accounts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Reassign duplicate customers' accounts to the surviving record and flag them ``moved``."""
    return (
        skew_join(accounts, duplicates, "customer_id", "left")
        .withColumn("customer_id", coalesce("kept_id", "customer_id"))
        .withColumn("moved", isnotnull("kept_id"))
        .drop("kept_id")
    )


def summarize_customer_merges(
    surviving_customers: DataFrame,
    duplicates: DataFrame,
    reassigned_accounts: DataFrame,
) -> DataFrame:
    """Summarize the merged records, accounts and total balance of each surviving customer."""
    duplicate_counts = duplicates.groupBy(col("kept_id").alias("customer_id")).count()
    account_totals = reassigned_accounts.groupBy("customer_id").agg(
        count("*").alias("account_count"),
        count_if("moved").alias("moved_accounts"),
        F.sum("balance").alias("balance"),
    )
    return (
        surviving_customers.join(duplicate_counts, "customer_id", "left")
        .join(account_totals, "customer_id", "left")
        .fillna(0, ["count", "account_count", "moved_accounts"])
        .select(
            "customer_id",
            *NAME_COLUMNS,
            (col("count") + 1).alias("record_count"),
            "account_count",
            "moved_accounts",
            coalesce_zero("balance").alias("total_balance"),
        )
    )


def build_cleaning_log(
    accounts: DataFrame, transactions: DataFrame, duplicates: DataFrame, today: date
) -> DataFrame:
    """List each row that cleaning updates or removes, with the fix applied and the new value."""

    def build_log_entries(
        df: DataFrame, key: str, fix: str, new_value: Column
    ) -> DataFrame:
        return df.select(
            col(key).alias("row_key"),
            lit(fix).alias("fix"),
            new_value.cast("string").alias("new_value"),
        )

    missing_status = accounts.filter(isnull("account_status"))
    missing_date = transactions.filter(isnull("transaction_date"))
    fixes = {
        "accounts": build_log_entries(
            missing_status, "account_id", "fill_status", lit(ACTIVE)
        ),
        "bank_transactions": build_log_entries(
            missing_date, "transaction_id", "fill_date", lit(today)
        ),
        "bank_customers": build_log_entries(
            duplicates, "customer_id", "remove_duplicate", col("kept_id")
        ),
    }
    return union_with_label("table_name", fixes.items())


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Group records transitively linked by shared identifiers, using the lowest id as the group id.

    Each record is linked only to the lowest id that shares an identifier with it. This yields the
    same connected components as linking all pairs, with at most one edge per record and identifier.
    """
    identifiers = [array(*map(match_form, columns)) for columns in IDENTITY_MATCH_KEYS]
    customer_identifiers = customers.select(
        col("customer_id").alias("node"),
        posexplode(array(*identifiers)).alias("kind", "identifier"),
    ).filter(forall("identifier", isnotnull))
    shared_identifiers = (
        customer_identifiers.groupBy("kind", "identifier")
        .agg(F.min("node").alias("neighbour"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_join(
        customer_identifiers, shared_identifiers, ["kind", "identifier"]
    ).filter("node != neighbour")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customers.join(components, "customer_id", "left").select(
        "customer_id",
        coalesce("lowest_node", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )

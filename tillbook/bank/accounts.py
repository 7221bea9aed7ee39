"""Account opening, overdraft limit updates and branch assignment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tillbook.bank.rules import ACCOUNT_STATUSES, ACCOUNT_TYPES
from tillbook.functions.hashing import seeded_randint
from tillbook.functions.money import MONEY_TYPE
from tillbook.operators.changes import get_latest_by_key
from tillbook.operators.constraints import not_listed
from tillbook.operators.feeds import select_requests, apply_defaults
from tillbook.operators.joins import flag_orphans
from tillbook.operators.ordered import assign_ids, highest_id
from tillbook.sources.schemas import SCHEMAS

OPENED = "opened"
REQUEST_COLUMNS = [
    "customer_id",
    "account_type",
    "balance",
    "account_status",
    "created_at",
]

# Columns added to the accounts table after its initial schema; both are null for new accounts.
ADDED_FIELDS = [
    SCHEMAS["accounts"]["branch_id"],
    SCHEMAS["accounts"]["overdraft_limit"],
]


def select_opening_requests(bank_changes: DataFrame) -> DataFrame:
    """Select account opening requests from the back-office feed and apply column defaults."""
    columns = ("requested_at", "omitted_columns", *REQUEST_COLUMNS)
    requests = select_requests(bank_changes, "open_account", *columns)
    defaults = {
        "balance": lit(0).cast(MONEY_TYPE),
        "created_at": col("requested_at").cast("date"),
    }
    return apply_defaults(requests, defaults).drop("requested_at")


def validate_opening_requests(
    requests: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add a ``status`` to each request and give valid ones a new ``account_id`` in ``seq`` order."""
    status = (
        when(not_listed("account_type", ACCOUNT_TYPES), "bad_type")
        .when(not_listed("account_status", ACCOUNT_STATUSES), "bad_status")
        .when(col("orphan"), "unknown_customer")
        .otherwise(OPENED)
    )
    validated = flag_orphans(requests, customers, "customer_id", "orphan").withColumn(
        "status", status
    )
    max_id = highest_id(accounts, "account_id")
    return assign_ids(
        validated.drop("orphan"), "account_id", "seq", max_id, col("status") == OPENED
    )


def new_accounts(validated: DataFrame) -> DataFrame:
    """Build an account row for each valid request."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in ADDED_FIELDS
    ]
    return validated.filter(col("status") == OPENED).select(
        "account_id", *REQUEST_COLUMNS, *null_columns
    )


def get_latest_limit_updates(
    bank_changes: DataFrame, applied_updates: DataFrame | None = None
) -> DataFrame:
    """Return the ``seq`` and ``overdraft_limit`` of each account's latest overdraft request.

    Limits are truncated toward zero. ``applied_updates`` holds the results of earlier runs; a
    request is skipped unless it is newer than the update already applied to its account.
    """
    is_limit_request = (col("request_type") == "set_overdraft") & isnotnull(
        "account_id"
    )
    requests = bank_changes.filter(is_limit_request).select(
        "account_id", "seq", col("new_limit").cast("int").alias("overdraft_limit")
    )
    limits = get_latest_by_key(requests, ["account_id"], "seq")
    if applied_updates is None:
        return limits
    joined = limits.join(
        applied_updates.selectExpr("account_id", "seq AS reached"), "account_id", "left"
    )
    return joined.filter("reached IS NULL OR seq > reached").drop("reached")


def assign_branches(
    accounts: DataFrame, first_id: int, last_id: int, num_branches: int, seed: int
) -> DataFrame:
    """Assign accounts in an inclusive id range a uniform random branch, 1 to ``num_branches``."""
    in_range = col("account_id").between(first_id, last_id)
    random_branch = seeded_randint("account_id", num_branches, seed)
    return accounts.withColumn(
        "branch_id", when(in_range, random_branch).otherwise(col("branch_id"))
    )

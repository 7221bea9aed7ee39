"""Allowed values, column constraints and sign conventions for the bank tables."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tillbook.operators.constraints import TableRules

# Allowed values for the categorical columns.
ACCOUNT_TYPES = ("Savings", "Checking", "Credit")
ACCOUNT_STATUSES = ("Active", "Inactive")
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Purchase")

ACTIVE, INACTIVE = ACCOUNT_STATUSES
DEPOSIT, WITHDRAWAL, TRANSFER, PURCHASE = TRANSACTION_TYPES
DEBIT_TYPES = (WITHDRAWAL, TRANSFER, PURCHASE)

# Types that increase a derived balance. The bank's rule as written lists only 'Credit', which is
# not a valid transaction type, so it subtracts deposits too; reports include both interpretations.
LITERAL_CREDIT_TYPES = ("Credit",)
DEPOSIT_CREDIT_TYPES = (DEPOSIT,)

# An account is flagged when it has more than this many withdrawals above this amount.
LARGE_WITHDRAWAL_COUNT = 3
LARGE_WITHDRAWAL_AMOUNT = Decimal(500)

# Constraints for the four bank tables; lengths are in code points.
BANK_RULES = {
    "branches": TableRules(
        required=("branch_name", "branch_location"),
        max_length={
            "branch_name": 100,
            "branch_location": 200,
            "branch_manager": 100,
            "contact_number": 20,
        },
    ),
    "bank_customers": TableRules(
        max_length={
            "first_name": 50,
            "last_name": 50,
            "email": 100,
            "phone_number": 15,
        },
        unique=("email",),
    ),
    "accounts": TableRules(
        allowed={"account_type": ACCOUNT_TYPES, "account_status": ACCOUNT_STATUSES},
        max_length={"account_type": 20, "account_status": 10},
        parents={"customer_id": "bank_customers", "branch_id": "branches"},
    ),
    "bank_transactions": TableRules(
        allowed={"transaction_type": TRANSACTION_TYPES},
        max_length={"transaction_type": 10},
        parents={"account_id": "accounts"},
    ),
}

# account_id is nullable in the ledger but required in the audit record.
AUDIT_REQUIRED_COLUMNS = {"bank_transactions": ("account_id",)}


def has_type(*types: str) -> Column:
    """Return whether the transaction type exactly matches one of ``types``; null if it is null."""
    return col("transaction_type").isin(*types)


def amount_if_type(*types: str) -> Column:
    """Return the amount if the transaction type is one of ``types``, otherwise null."""
    return when(has_type(*types), col("amount"))


def signed_amount(credit_types: Sequence[str]) -> Column:
    """Return the amount for credit types and its negation for any other type, including null."""
    return amount_if_type(*credit_types).otherwise(-col("amount"))


def posted_amount() -> Column:
    """Return the balance change caused by a transaction; null if its type is invalid."""
    return amount_if_type(DEPOSIT).when(has_type(*DEBIT_TYPES), -col("amount"))


def is_large_withdrawal(amount_threshold: Decimal = LARGE_WITHDRAWAL_AMOUNT) -> Column:
    """Return a predicate matching withdrawals strictly greater than ``amount_threshold``."""
    return has_type(WITHDRAWAL) & (col("amount") > amount_threshold)

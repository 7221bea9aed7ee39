"""Composable job steps that apply bank requests within a release.

Each step records the outcomes of the requests it processes and skips requests already recorded in
the source. It returns the changed rows; the calling job is responsible for writing them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tillbook.bank import accounts, amendments, posting
from tillbook.operators.changes import update_matched
from tillbook.operators.feeds import deduplicate_requests, filter_unprocessed
from tillbook.operators.joins import split_by_candidate_keys
from tillbook.operators.ordered import highest_id
from tillbook.plans.workflows import record_rejections
from tillbook.sources import Release, Tables
from tillbook.sources.workspace import materialize

# Tables in which the steps record the outcome of each request.
RECORD_TABLES = (
    "posting_outcomes",
    "refused_postings",
    "transaction_audit",
    "audit_outcomes",
    "amendment_outcomes",
    "opening_outcomes",
    "refused_openings",
    "last_overdraft_calls",
)


def get_pending_postings(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the deduplicated posting requests that have no outcome yet."""
    return filter_unprocessed(
        deduplicate_requests(requests), tables.get("posting_outcomes")
    )


def record_postings(
    release: Release,
    outcomes: DataFrame,
    strict: bool = False,
    excerpt: DataFrame | None = None,
) -> DataFrame:
    """Assign transaction ids to evaluated postings, and record the outcomes and rejections.

    ``excerpt`` is an optional subset of the ledger. Its maximum id is used as a lower bound to
    prune the scan for the ledger's maximum id.
    """
    ledger = release.source["bank_transactions"]
    if max_known_id := highest_id(excerpt, "transaction_id"):
        ledger = ledger.filter(col("transaction_id") >= max_known_id)
    outcomes_with_ids = posting.assign_transaction_ids(outcomes, ledger)
    rejected = outcomes_with_ids.filter(~posting.is_posted()).drop("transaction_id")
    record_rejections(release, "refused_postings", rejected, strict)
    release.append("posting_outcomes", outcomes_with_ids.drop("description"))
    return outcomes_with_ids


def split_ledger_by_corrections(
    tables: Tables, ledger: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into transactions that pending corrections may reference, and the rest.

    A correction is pending until it is both audited and applied, and both steps share this lookup.
    """
    audit_outcomes = tables.get("audit_outcomes")
    pending_ids = filter_unprocessed(changes, audit_outcomes).select("transaction_id")
    if audit_outcomes is not None:
        unapplied = filter_unprocessed(audit_outcomes, tables.get("amendment_outcomes"))
        pending_ids = pending_ids.union(unapplied.select("transaction_id"))
    pending_ids = materialize(pending_ids.filter(isnotnull("transaction_id")))
    return split_by_candidate_keys(ledger, pending_ids, "transaction_id", shared=True)


def audit_corrections(
    release: Release, candidate_txns: DataFrame, changes: DataFrame
) -> DataFrame:
    """Validate and audit new corrections, and return all outcomes, including those of prior runs.

    ``candidate_txns`` must include all transactions referenced by the new corrections.
    """
    prior_outcomes = release.source.get("audit_outcomes")
    pending_requests = filter_unprocessed(
        amendments.select_amendment_requests(changes), prior_outcomes
    )
    validated = materialize(
        amendments.validate_amendment_requests(
            pending_requests, candidate_txns, prior_outcomes
        )
    )
    max_audit_id = highest_id(release.source.get("transaction_audit"), "audit_id")
    outcomes = validated.select(amendments.OUTCOME_COLUMNS)
    release.append(
        "transaction_audit",
        amendments.build_audit_records(validated, after=max_audit_id),
    )
    release.append("audit_outcomes", outcomes)
    return outcomes if prior_outcomes is None else prior_outcomes.unionByName(outcomes)


def get_unapplied_corrections(
    release: Release, candidate_txns: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return unapplied corrections, taken from the audit outcomes so none bypasses the audit."""
    unapplied = filter_unprocessed(
        audit_corrections(release, candidate_txns, changes),
        release.source.get("amendment_outcomes"),
    )
    release.append("amendment_outcomes", unapplied)
    return unapplied.filter(col("status") == amendments.AMENDED)


def open_accounts(
    release: Release, changes: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate pending account opening requests, and return the new accounts."""
    tables = release.source
    pending_requests = filter_unprocessed(
        accounts.select_opening_requests(changes), tables.get("opening_outcomes")
    )
    outcomes = accounts.validate_opening_requests(
        pending_requests, tables["accounts"], tables["bank_customers"]
    )
    rejected = outcomes.filter("account_id IS NULL").drop("account_id")
    record_rejections(release, "refused_openings", rejected, strict)
    release.append("opening_outcomes", outcomes)
    return accounts.new_accounts(outcomes)


def apply_overdraft_limits(
    release: Release, existing_accounts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return accounts with their latest limits, ignoring updates older than the last applied."""
    limit_updates = materialize(
        accounts.get_latest_limit_updates(
            changes, release.source.get("last_overdraft_calls")
        )
    )
    release.upsert("last_overdraft_calls", limit_updates, ["account_id"])
    return update_matched(existing_accounts, limit_updates.drop("seq"), "account_id")

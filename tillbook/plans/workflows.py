"""Shared bank and shop workflows: loading extracts, recording rejections and publishing reports."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from tillbook.operators.constraints import LOADED, Rules, TableRules
from tillbook.operators.stacking import union_with_label
from tillbook.sources import Release
from tillbook.sources.schemas import get_key_column

Classifier = Callable[[DataFrame, TableRules, Mapping[str, DataFrame]], DataFrame]


class RejectedRequestError(ValueError):
    """Raised when a job running in strict mode rejects a request."""


def load_extracts(release: Release, rules: Rules, classify: Classifier) -> DataFrame:
    """Publish each table's valid rows and write its rejected rows to ``<table>_quarantine``.

    ``rules`` must list parent tables before their children. Returns the written row counts by table
    and outcome.
    """
    extracts = release.source
    extracts.verify_schemas(rules)
    for name, table_rules in rules.items():
        columns = extracts[name].columns
        quarantine_table = f"{name}_quarantine"
        parents = {
            parent: release.read_back(parent) for parent in table_rules.parents.values()
        }
        release.route(
            classify(extracts[name], table_rules, parents),
            when(col("outcome") == LOADED, name).otherwise(quarantine_table),
            {name: columns, quarantine_table: [*columns, "outcome"]},
        )
    committed_tables = release.commit()
    outcomes = (
        (name, df.select(col(get_key_column(name)).alias("key"), "outcome"))
        for name in rules
        for df in (
            committed_tables[name].withColumn("outcome", lit(LOADED)),
            committed_tables[f"{name}_quarantine"],
        )
    )
    return (
        union_with_label("table_name", outcomes)
        .groupBy("table_name", "outcome")
        .agg(
            count("*").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )


def record_rejections(
    release: Release, table_name: str, rejected: DataFrame, strict: bool
) -> None:
    """Append rejected requests to a table with a ``reason``; if ``strict``, raise on the first."""
    if strict and (first_rejected := rejected.orderBy("seq").first()):
        raise RejectedRequestError(
            f"call {first_rejected.seq} was refused: {first_rejected.status}"
        )
    release.append(table_name, rejected.withColumnRenamed("status", "reason"))


def publish_reports(
    release: Release,
    inputs: Sequence[str],
    build_reports: Callable[..., Mapping[str, DataFrame]],
    **parameters: object,
) -> DataFrame:
    """Build reports from the input tables, publish them as one version and return their row counts.

    A restart with the same inputs and parameters writes only the reports that are still missing.
    """
    release.source.verify_schemas(inputs, allow_more=True)
    published = release.resume(
        inputs, build_reports.__module__, sorted(parameters.items())
    )
    if published is None:
        reports = build_reports(
            *(release.source[name] for name in inputs), **parameters
        )
        for name, report in reports.items():
            release.replace(name, report)
        published = release.commit(reports=list(reports))
    report_names = published.versions[0].notes["reports"]
    report_rows = union_with_label(
        "report",
        ((name, published[name].selectExpr("1 AS row")) for name in report_names),
    )
    # Add a placeholder with a null ``row`` per report, so that empty reports get a count of 0.
    placeholders = release.spark.range(1).select(
        explode(lit(report_names)).alias("report")
    )
    grouped = report_rows.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "report"
    )
    return grouped.agg(count("row").alias("row_count"))

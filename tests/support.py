"""Helpers for writing test tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.plans.definitions import get_reference_sql
from tillbook.settings import SLICE_ROWS_KEY
from tillbook.sources import Release, Tables
from tillbook.sources.schemas import SCHEMAS

# Treat any group of more than 40 rows as too large for a single task.
SMALL_SLICE_CONF = {
    SLICE_ROWS_KEY: "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _coerce_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_date(arrow_type) and isinstance(value, str):
        return date.fromisoformat(value)
    return value


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the declared schema from dicts or tuples; missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    dict_rows = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.type) for f in schema}
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_extracts(folder, tables):
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_extract(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_stream_input(input_dir, table_name, rows):
    """Atomically write rows as one Parquet file in a stream's input directory."""
    folder = Path(input_dir, table_name)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), folder / ".arriving")
    (folder / ".arriving").rename(folder / f"{uuid4().hex}.parquet")


def make_request(seq, request_type=None, **columns):
    """Build a feed row, deriving ``requested_at`` from ``seq`` unless overridden."""
    requested_at = datetime(2025, 1, 1) + timedelta(minutes=seq)
    return {
        "seq": seq,
        "requested_at": requested_at,
        "request_type": request_type,
        **columns,
    }


def make_posting_request(seq, account_id, transaction_type, amount, **columns):
    return make_request(
        seq,
        account_id=account_id,
        transaction_type=transaction_type,
        amount=amount,
        **columns,
    )


def collect_rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's row order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first."""
    return sort_nulls_first(collect_rows(df, *columns))


def read_published_rows(spark, folder, table_name, *columns):
    return collect_sorted_rows(Tables.open(spark, folder)[table_name], *columns)


def run_sql(folder, sql):
    """Run DuckDB SQL over a folder of extracts."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result_df, job, folder):
    """Assert that schema and rows match the job's reference SQL, within floating-point tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(folder, get_reference_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = Counter(arrow_to_tuples(actual))
    expected_rows = Counter(arrow_to_tuples(expected))
    extra = sort_nulls_first((actual_rows - expected_rows).elements())
    missing = sort_nulls_first((expected_rows - actual_rows).elements())
    approx_missing = [
        tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row)
        for row in missing
    ]
    assert extra == approx_missing, f"unexpected {extra[:3]}, missing {missing[:3]}"


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counted_rows(spark, parent):
    """Count the rows ``read`` and ``shuffled`` by tasks in the block, using a Spark event log.

    ``largest_task`` is the maximum number of shuffle records read by a single task.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    event_log_dir = Path(parent, f"events-{uuid4().hex}")
    event_log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "counted",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(event_log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (event_log_dir / "counted").read_text(encoding="utf-8").splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            counts["largest_task"] = max(counts["largest_task"], shuffle_records_read)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(folder):
    """Inject a failure between writing to ``folder`` and committing, and assert that it is raised."""
    original_commit = Release.commit

    def fail_before_commit(release, **metadata):
        if not release.folder.endswith(folder):
            return original_commit(release, **metadata)
        release.finish_writes()
        raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Release, "commit", fail_before_commit)
        yield

"""Persistent views: SQL queries saved in a folder and run against that folder's tables."""

from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files
from tillbook.sources.tables import Tables


def save_view(spark: SparkSession, folder: str, name: str, query: str) -> None:
    """Save a query with ``{table}`` placeholders. Raises if the view exists with different SQL."""
    path = _view_path(folder, name)
    if not files.exists(spark, path) or files.read_text(spark, path) != query:
        files.create_text_atomically(spark, path, query)


def open_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a saved view against the folder's latest version and register it as a temp view."""
    query = files.read_text(spark, _view_path(folder, name))
    tables = Tables.open(spark, folder)
    referenced_tables = {
        table: tables[table] for _, table, _, _ in Formatter().parse(query) if table
    }
    df = spark.sql(query, **referenced_tables)
    df.createOrReplaceTempView(name)
    return df


def _view_path(folder: str, name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot be the name of a view")
    return f"{folder}/_views/{name}.sql"

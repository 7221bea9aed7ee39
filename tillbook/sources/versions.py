"""Version manifests for a published folder.

Each version is a small JSON manifest, ``_versions/<number>.json``, listing the Parquet folders of
each table. Data is never overwritten, and creating the manifest is the only step that changes what
readers see, so commits are atomic across tables.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.operators.changes import get_latest_by_key, overlay
from tillbook.sources import files


@dataclass(frozen=True)
class StoredTable:
    """A table's Parquet folders, oldest first. With a ``key``, later parts are upserted on read."""

    schema: StructType
    parts: tuple[str, ...]
    key: tuple[str, ...] = ()

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table. Columns added after a part was written are null in that part."""
        reader = spark.read.schema(self.schema)
        paths = [f"{folder}/{part}" for part in self.parts]
        if self.key and len(paths) > 1:
            revision_dfs = [
                reader.parquet(path).withColumn("_revision", lit(revision))
                for revision, path in enumerate(paths[1:])
            ]
            updates_df = get_latest_by_key(
                reduce(DataFrame.unionByName, revision_dfs), self.key, "_revision"
            )
            df = overlay(
                reader.parquet(paths[0]), updates_df.drop("_revision"), self.key
            )
        else:
            df = reader.parquet(*paths)
        columns = self.schema.fieldNames()
        return df if df.columns == columns else df.select(columns)


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a folder. Version 0 means nothing has been published yet."""

    folder: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _version_path(folder: str, version_number: int) -> str:
    return f"{folder}/_versions/{version_number:010d}.json"


def _find_latest_version_number(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search over the consecutive version numbers.

    This avoids listing the manifests, which a stream creates in large numbers.
    """

    def is_missing(version_number: int) -> bool:
        return not files.exists(spark, _version_path(folder, version_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Version:
    """Read the manifest of the given version, defaulting to the latest."""
    folder = files.qualify_path(spark, folder)
    number = _find_latest_version_number(spark, folder) if number is None else number
    if number == 0:
        return Version(folder)
    manifest = json.loads(files.read_text(spark, _version_path(folder, number)))
    tables = {
        name: StoredTable(
            StructType.fromJson(table["schema"]),
            tuple(table["parts"]),
            tuple(table["key"]),
        )
        for name, table in manifest["tables"].items()
    }
    return Version(folder, number, tables, manifest["notes"])


def write_version(spark: SparkSession, version: Version) -> None:
    """Commit a version. Raises ``FileExistsError`` if another run committed that number first."""
    tables = {
        name: {
            "parts": table.parts,
            "key": table.key,
            "schema": table.schema.jsonValue(),
        }
        for name, table in version.tables.items()
    }
    manifest_json = json.dumps({"notes": version.notes, "tables": tables}, indent=1)
    files.create_text_atomically(
        spark, _version_path(version.folder, version.number), manifest_json
    )

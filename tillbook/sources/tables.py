"""Table lookup by name across raw extracts and published versions."""

import hashlib
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files
from tillbook.sources.schemas import SCHEMAS, require_columns
from tillbook.sources.versions import StoredTable, Version, read_version

Folders = str | Sequence[str]


class Tables:
    """The tables of one or more folders, each pinned to one version.

    A folder provides its published tables and its raw ``<table>.parquet`` extracts; a published
    table takes precedence over the extract. Folders are searched in order and the first match is
    used, so ``[warehouse, extracts]`` reads whatever earlier jobs changed from the warehouse and
    everything else from the extracts.
    """

    def __init__(self, spark: SparkSession, versions: Sequence[Version]) -> None:
        self.spark = spark
        self.versions = tuple(versions)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folders: Folders) -> "Tables":
        """Open the latest version of one or more folders."""
        paths = [folders] if isinstance(folders, str | os.PathLike) else folders
        return cls(spark, [read_version(spark, os.fspath(path)) for path in paths])

    def __contains__(self, name: str) -> bool:
        return self.home_of(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            version, table = self._find(name)
            self._frames[name] = table.read(self.spark, version.folder)
        return self._frames[name]

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return ``None`` if it does not exist."""
        return self[name] if name in self else None

    def home_of(self, name: str) -> Version | None:
        """Return the version of the first folder that contains the table, or ``None``."""
        for version in self.versions:
            if name in version.tables:
                return version
            if name in SCHEMAS and files.exists(
                self.spark, f"{version.folder}/{name}.parquet"
            ):
                return version
        return None

    def verify_schemas(self, names: Iterable[str], allow_more: bool = False) -> None:
        """Raise ``SchemaMismatchError`` if a raw extract's files differ from its declared schema.

        Undeclared columns are a mismatch too, because a job that copies the table would lose them.
        A job that only reads the table can set ``allow_more`` to accept them.
        """
        for name in names:
            version, table = self._find(name)
            if name not in version.tables:
                extract = self.spark.read.parquet(
                    f"{version.folder}/{table.parts[0]}", mergeSchema=True
                )
                require_columns(name, extract.schema, table.schema, allow_more)

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the paths, sizes and modification times of the tables' folders."""
        resolved = [self._find(name) for name in names]
        paths = [
            f"{version.folder}/{part}"
            for version, table in resolved
            for part in table.parts
        ]
        sizes = [files.get_size_bytes(self.spark, path) for path in paths]
        return digest(
            (paths, sizes, [files.modified_at(self.spark, path) for path in paths])
        )

    def _find(self, name: str) -> tuple[Version, StoredTable]:
        source_version = self.home_of(name)
        if source_version is None:
            folders = ", ".join(version.folder for version in self.versions)
            raise FileNotFoundError(f"no table {name} in {folders}")
        return source_version, source_version.tables.get(name) or StoredTable(
            SCHEMAS[name], (f"{name}.parquet",)
        )


def digest(value: object) -> str:
    """Return a short hash of a value's ``repr`` that is stable across runs."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def read_tables(spark: SparkSession, folders: Folders, *names: str) -> list[DataFrame]:
    """Read the named tables from a consistent snapshot of each folder."""
    tables = Tables.open(spark, folders)
    return [tables[name] for name in names]

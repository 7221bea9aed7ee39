"""Writing and committing the next version of an output folder."""

import logging
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillbook.operators.changes import overlay
from tillbook.sources import files
from tillbook.sources.schemas import require_columns
from tillbook.sources.tables import Folders, Tables, digest
from tillbook.sources.versions import StoredTable, Version, read_version, write_version
from tillbook.sources.workspace import new_scratch_path, scratch_space

log = logging.getLogger(__name__)

MAX_CONCURRENT_WRITES = 6
MAX_PARTS = 16


class Release:
    """The tables written by one job run, published atomically by ``commit``.

    Every write goes to a new folder, so an interrupted run leaves the previous version intact.
    Tables of the previous version that the run does not write are carried over. Writes run
    concurrently in the background, which keeps the cluster busy while any one waits on stragglers.
    Without an output folder, the release goes to a new one under ``spark.checkpoint.dir``.
    """

    def __init__(self, source: Tables, folder: str | None = None) -> None:
        self.source = source
        self.spark = spark = source.spark
        self.folder = files.qualify_path(
            spark, os.fspath(folder or new_scratch_path(spark, "output"))
        )
        pinned = [
            version for version in source.versions if version.folder == self.folder
        ]
        self.previous = pinned[0] if pinned else read_version(spark, self.folder)
        self._tables = dict(self.previous.tables)
        self._run: dict[str, str] = {}
        self._writers = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: dict[str, Future] = {}

    def resume(self, inputs: Iterable[str], *parameters: object) -> Tables | None:
        """Resume a previous attempt that had the same inputs and parameters.

        Tables that the attempt completed are not rewritten. If it also committed, its version is
        returned and no work remains.
        """
        fingerprints = {name: self.source.fingerprint(name) for name in inputs}
        self._run = {"parameters": repr(parameters), **fingerprints}
        committed_run = self.previous.notes.get("run", {})
        changed = (
            name
            for name, value in self._run.items()
            if committed_run.get(name) != value
        )
        # An input that is read from the committed version itself may be that run's own output.
        if all(self._continues(name) for name in changed):
            return Tables(self.spark, [self.previous])
        return None

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table with ``df``."""
        part = self._write(name, df, partition_by, options)
        self._tables[name] = StoredTable(df.schema, (part,))

    def keep(self, name: str) -> None:
        """Publish a source table unchanged, copying it only if it is stored elsewhere."""
        if not self._continues(name):
            self.replace(name, self.source[name])

    def start_afresh(self) -> None:
        """Exclude all tables carried over from the previous version."""
        self._tables = {name: self._tables[name] for name in self._writes}

    def append(self, name: str, df: DataFrame, cluster_by: Sequence[str] = ()) -> None:
        """Append rows to the named source table, creating it if it does not exist.

        A table stored elsewhere is copied here once. After that only new rows are written, and at
        ``MAX_PARTS`` parts the smaller half is compacted. Every part is sorted by the
        ``cluster_by`` columns, so that lookups on them can skip most of the data.
        """
        if not self._continues(name):
            existing = self.source.get(name)
            df = df if existing is None else existing.unionByName(df)
            self.replace(name, df.orderBy(*cluster_by) if cluster_by else df)
            return
        table = self._tables[name]
        df = df.select([df[field.name].cast(field.dataType) for field in table.schema])
        retained_parts = list(table.parts)
        if len(retained_parts) >= MAX_PARTS:
            retained_parts.sort(
                key=lambda part: files.get_size_bytes(
                    self.spark, f"{self.folder}/{part}"
                )
            )
            to_compact = StoredTable(
                table.schema, tuple(retained_parts[: MAX_PARTS // 2])
            )
            df = to_compact.read(self.spark, self.folder).unionByName(df)
            retained_parts = retained_parts[MAX_PARTS // 2 :]
            cluster_by = cluster_by or df.columns[:1]
        part = self._write(name, df.orderBy(*cluster_by) if cluster_by else df)
        self._tables[name] = StoredTable(table.schema, (*retained_parts, part))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        initial: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``: replace the rows that match on a non-null key, and insert the rest.

        A table that does not exist yet is seeded from ``initial``. After that only changed rows
        are written, until the table reaches ``MAX_PARTS`` parts and is fully rewritten. Each file
        is sorted by the key, so that lookups can skip most of its Parquet pages.
        """
        retained_parts: tuple[str, ...] = ()
        if self._continues(name) and len(self._tables[name].parts) < MAX_PARTS:
            retained_parts = self._tables[name].parts
        elif name in self.source:
            df = overlay(self.source[name], df, key).repartitionByRange(*key)
        elif initial is not None:
            df = overlay(initial, df, key)
        part = self._write(name, df.sortWithinPartitions(*key))
        self._tables[name] = StoredTable(df.schema, (*retained_parts, part), tuple(key))

    def route(
        self, df: DataFrame, destination: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Write several tables in one pass, routing each row to its ``destination`` table."""
        first_table = next(iter(columns))
        partition_dirs = {name: f"table={name}" for name in columns}
        routed = df.withColumn("table", destination)
        part = self._write(
            first_table, routed, ["table"], subfolders=partition_dirs.values()
        )
        for name, table_columns in columns.items():
            self._writes[name] = self._writes[first_table]
            self._tables[name] = StoredTable(
                df.select(*table_columns).schema, (f"{part}/{partition_dirs[name]}",)
            )

    def add_columns(self, name: str, columns: Sequence[StructField]) -> None:
        """Add columns to a table in this folder without rewriting it; existing columns are kept."""
        table = self._tables[name]
        new_columns = [
            column for column in columns if column.name not in table.schema.fieldNames()
        ]
        schema = StructType([*table.schema, *new_columns])
        require_columns(name, schema, StructType(list(columns)), allow_more=True)
        self._tables[name] = StoredTable(schema, table.parts, table.key)

    def read_back(self, name: str) -> DataFrame:
        """Wait for this release's write of a table and read it back before it is committed."""
        self._writes[name].result()
        return self._tables[name].read(self.spark, self.folder)

    def finish_writes(self) -> None:
        """Wait for all writes, even if one fails, so that a retry can reuse the completed ones."""
        self._writers.shutdown()

    def commit(self, **notes: Any) -> Tables:
        """Finish all writes and publish them. Fails if a concurrent run has committed first."""
        self.finish_writes()
        for future in self._writes.values():
            future.result()
        if self._run:
            notes["run"] = self._run
        version = Version(
            self.folder, self.previous.number + 1, dict(self._tables), notes
        )
        write_version(self.spark, version)
        log.info(
            "published %s as version %d of %s",
            [*self._writes],
            version.number,
            self.folder,
        )
        return Tables(self.spark, [version])

    def _continues(self, name: str) -> bool:
        """Return whether the source read this table from the version that is being superseded."""
        return (
            name in self.previous.tables and self.source.home_of(name) is self.previous
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        subfolders: Iterable[str] = (),
    ) -> str:
        """Start writing a new part, with ``subfolders`` even if empty; return its relative path."""
        if name in self._writes:
            raise ValueError(f"{name} is written twice in one release")
        prefix = f"v{self.previous.number + 1}-{digest(self._run) + '-' if self._run else ''}"
        finished_part = self._finished_part(name, prefix) if self._run else None
        part = finished_part or f"{name}/{prefix}{uuid4().hex[:12]}"

        def write_part() -> None:
            if not finished_part:
                writer = df.write.options(**(options or {})).partitionBy(*partition_by)
                writer.parquet(f"{self.folder}/{part}")
            for subfolder in subfolders:
                files.make_folder(self.spark, f"{self.folder}/{part}/{subfolder}")

        self._writes[name] = self._writers.submit(
            inheritable_thread_target(self.spark)(write_part)
        )
        return part

    def _finished_part(self, name: str, prefix: str) -> str | None:
        for attempt in files.list_folder(self.spark, f"{self.folder}/{name}"):
            success_marker = f"{self.folder}/{name}/{attempt}/_SUCCESS"
            if attempt.startswith(prefix) and files.exists(self.spark, success_marker):
                return f"{name}/{attempt}"
        return None


@contextmanager
def open_release(
    spark: SparkSession, data_dir: Folders, out_dir: str | None
) -> Iterator[tuple[Tables, Release]]:
    """Open a job's input tables and output release. Intermediate data is deleted on exit."""
    tables = Tables.open(spark, data_dir)
    release = Release(tables, out_dir)
    with scratch_space(spark):
        try:
            yield tables, release
        finally:
            release.finish_writes()

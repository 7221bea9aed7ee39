"""Intermediate tables staged on the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only local mode may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tillbook-{label}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block when it exits, instead of at application shutdown."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def _staging_path(spark: SparkSession) -> str:
    if folder := _scratch_folder.get():
        return f"{folder}/{uuid4().hex}"
    folder = new_scratch_path(spark, "scratch")
    fs, hadoop_path = files.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/rows"


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using the ``reader`` session if given.

    This truncates the lineage, fixes the assignment of rows to partitions, and gives the optimizer
    accurate size statistics, so the table is broadcast only when it really is small.
    """
    spark = reader or df.sparkSession
    path = _staging_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

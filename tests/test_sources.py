"""Test reading extracts, publishing versions and materializing intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField

from tests.support import read_published_rows, collect_sorted_rows
from tillbook.sources import Release, Tables
from tillbook.sources import release as release_module
from tillbook.sources.schemas import SchemaMismatchError
from tillbook.sources.versions import Version, read_version, write_version
from tillbook.sources.workspace import scratch_space, get_shared_folder, materialize

SUPPLIERS_SCHEMA = "supplier_id long, name string"


def commit_change(spark, data_dirs, method_name, rows, *args):
    release = Release(Tables.open(spark, data_dirs), data_dirs[0])
    getattr(release, method_name)(
        "suppliers", spark.createDataFrame(rows, SUPPLIERS_SCHEMA), *args
    )
    return release.commit()


def get_supplier_parts(spark, data_dir):
    return read_version(spark, data_dir).tables["suppliers"].parts


def test_reads_table_from_first_directory_containing_it(spark, extracts, out_dir):
    data_dirs = [out_dir, extracts(suppliers=[(1, "raw")], shop_users=[(7, "ann")])]
    commit_change(spark, data_dirs, "replace", [(1, "published")])
    assert read_published_rows(spark, data_dirs, "suppliers") == [(1, "published")]
    assert read_published_rows(spark, data_dirs, "shop_users") == [(7, "ann", None)]
    with pytest.raises(FileNotFoundError, match="shop_users"):
        read_published_rows(spark, out_dir, "shop_users")


@pytest.mark.parametrize(
    "columns",
    [
        {"supplier_id": [1]},
        {"supplier_id": ["1"], "name": ["a"]},
        {"supplier_id": [1], "name": ["a"], "extra": [0]},
    ],
)
def test_rejects_extract_with_schema_mismatch(spark, tmp_path, columns):
    pq.write_table(pa.table(columns), tmp_path / "suppliers.parquet")
    with pytest.raises(SchemaMismatchError, match="suppliers"):
        Tables.open(spark, tmp_path).verify_schemas(["suppliers"])


def test_reads_only_declared_columns_from_wider_extract(spark, tmp_path):
    columns = {"name": ["a"], "extra": [0], "supplier_id": [1]}
    pq.write_table(pa.table(columns), tmp_path / "suppliers.parquet")
    Tables.open(spark, tmp_path).verify_schemas(["suppliers"], allow_more=True)
    assert read_published_rows(spark, tmp_path, "suppliers") == [(1, "a")]


def test_reader_keeps_its_snapshot_and_old_versions_stay_readable(spark, out_dir):
    commit_change(spark, [out_dir], "replace", [(1, "first")])
    snapshot = Tables.open(spark, out_dir)
    commit_change(spark, [out_dir], "replace", [(1, "second")])
    assert collect_sorted_rows(snapshot["suppliers"]) == [(1, "first")]
    assert collect_sorted_rows(
        Tables(spark, [read_version(spark, out_dir, 1)])["suppliers"]
    ) == [(1, "first")]
    assert read_published_rows(spark, out_dir, "suppliers") == [(1, "second")]


def test_read_version_defaults_to_latest(spark, out_dir):
    for version_number in range(1, 20):
        write_version(spark, Version(out_dir, version_number))
        assert read_version(spark, out_dir).number == version_number


def test_failed_write_publishes_no_tables(spark, out_dir):
    commit_change(spark, [out_dir], "replace", [(1, "first")])
    release = Release(Tables.open(spark, out_dir), out_dir)
    release.replace(
        "suppliers", spark.createDataFrame([(1, "second")], SUPPLIERS_SCHEMA)
    )
    release.replace("broken", spark.range(1).select((1 / col("id")).alias("ratio")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        release.commit()
    assert read_published_rows(spark, out_dir, "suppliers") == [(1, "first")]


def test_only_one_concurrent_commit_succeeds(spark, out_dir):
    first_release, second_release = (
        Release(Tables.open(spark, out_dir), out_dir) for _ in range(2)
    )
    first_release.commit()
    with pytest.raises(FileExistsError):
        second_release.commit()


def test_append_copies_source_table_once_and_compacts_excess_parts(
    spark, extracts, out_dir, monkeypatch
):
    monkeypatch.setattr(release_module, "MAX_PARTS", 4)
    data_dirs = [
        out_dir,
        extracts(suppliers=[(-key, f"supplier {key}") for key in range(1, 999)]),
    ]
    commit_change(spark, data_dirs, "append", [(0, "new")])
    (initial_part,) = get_supplier_parts(spark, out_dir)
    for key in range(1, 6):
        commit_change(spark, data_dirs, "append", [(key, "new")])
    assert read_published_rows(spark, out_dir, "suppliers", "supplier_id") == [
        (k,) for k in range(-998, 6)
    ]
    assert initial_part in get_supplier_parts(spark, out_dir)
    assert len(get_supplier_parts(spark, out_dir)) <= 4


def test_upsert_keeps_latest_row_per_key(spark, out_dir, monkeypatch):
    monkeypatch.setattr(release_module, "MAX_PARTS", 3)
    expected = {}
    for rows in (
        [(1, "a"), (2, "b")],
        [(2, "c"), (3, "d")],
        [(2, None)],
        [(1, "e")],
        [],
    ):
        expected.update(rows)
        assert (
            dict(
                commit_change(spark, [out_dir], "upsert", rows, ["supplier_id"])[
                    "suppliers"
                ].collect()
            )
            == expected
        )
        assert len(get_supplier_parts(spark, out_dir)) <= 3


def test_add_columns_avoids_rewrite_and_rejects_type_changes(spark, out_dir):
    tables = commit_change(spark, [out_dir], "replace", [(1, "a")])
    original_parts = get_supplier_parts(spark, out_dir)
    release = Release(tables, out_dir)
    release.add_columns("suppliers", [StructField("town", StringType())])
    assert collect_sorted_rows(release.commit()["suppliers"]) == [(1, "a", None)]
    assert get_supplier_parts(spark, out_dir) == original_parts
    with pytest.raises(SchemaMismatchError):
        release.add_columns("suppliers", [StructField("town", IntegerType())])


def test_materializes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch_space(spark):
        file_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert (
            file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file_path.exists()
        )
    assert not file_path.exists()


def test_local_mode_creates_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

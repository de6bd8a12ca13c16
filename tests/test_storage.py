from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from gustline.jobs.tables import create_tables, fill_wind_speeds
from gustline.plans.rehearsals import create_warehouse_tables
from gustline.schemas import INT, TEXT, SchemaMismatchError, schema
from gustline.storage.catalog import STAGING_TABLES, TABLES
from gustline.storage.editions import VersionedFolder
from gustline.storage.folder import Folder
from gustline.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
    get_checkpoint_root,
)
from gustline.storage.table import BatchId, Table
from gustline.storage.warehouse import Warehouse
from tests.builders import create_df, read_rows
from tests.compare import assert_rows
from tests.stops import stopped_before_publishing

NOTES_SCHEMA = "month int, note string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark,
        str(tmp_path / "a table"),
        schema(month=INT, note=TEXT),
        {"month": col("month")},
    )
    table.append(create_df(spark, NOTES_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]))
    return table


def collect_notes(df) -> str:
    return "".join(sorted(row.note for row in df.collect()))


def test_replace_overwrites_or_clears_only_target_partitions(spark, table):
    snapshot_df = table.read()
    table.replace([(1,), (2,)], create_df(spark, NOTES_SCHEMA, [(1, "x")]))
    assert collect_notes(table.read()) == "cx"
    assert collect_notes(table.read([(None,)])) == "c"
    assert collect_notes(snapshot_df) == "abc"


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="no good"):
        table.overwrite(
            table.read().withColumn("note", raise_error("no good").cast("string"))
        )
    with stopped_before_publishing("a table"):
        table.overwrite(create_df(spark, NOTES_SCHEMA, [(1, "x")]))
    assert collect_notes(table.read()) == "abc"


def test_append_is_idempotent_for_replayed_batches(spark, table):
    for batch_id in (
        BatchId("s", 0),
        BatchId("s", 0),
        BatchId("other", 0),
        BatchId("s", 1),
        BatchId("s", 0),
    ):
        table.append(create_df(spark, NOTES_SCHEMA, [(1, "x")]), batch_id)
    assert collect_notes(table.read()) == "abcxxx"


@pytest.mark.parametrize(
    "columns",
    ["month int", "month bigint, note string", "month int, note string, more int"],
)
def test_append_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(SchemaMismatchError):
        table.append(create_df(spark, columns, []))


def test_compaction_preserves_rows_and_reports_superseded_folders(spark, table):
    table.append(create_df(spark, NOTES_SCHEMA, [(1, "x"), (1, "y")]))
    table.compact()
    assert collect_notes(table.read()) == "abcxy"
    assert len(table.read([(1,)]).inputFiles()) == 1
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "month=1",
        "month=1",
    ]
    assert all(Path(folder).exists() for folder in table.superseded_folders())


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "[odd] {name}"))
    folder.publish("note", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("note", b"second")
    assert (folder.glob("*"), folder.read("note")) == (["note"], b"first")


def test_latest_ignores_uncommitted_version(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with versions.new() as first:
        pass
    with pytest.raises(RuntimeError), versions.new() as uncommitted:
        Path(uncommitted).mkdir()
        raise RuntimeError
    assert versions.latest() == first
    with versions.new() as third:
        assert third != uncommitted
    assert versions.latest() == third


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        scoped_path = Path(
            urlparse(materialize(spark.range(3), "scoped").inputFiles()[0]).path
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert not scoped_path.exists() and unscoped_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(
        "gustline.storage.scratch.CHECKPOINT_SETTING", "gustline.not.set"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_checkpoint_root(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch_path(spark, "anything")


def test_create_warehouse_tables_returns_column_metadata(spark, odd_warehouse):
    expected = []
    for name in STAGING_TABLES:
        rows = read_rows(odd_warehouse, name)
        for position, column in enumerate(TABLES[name].schema, start=1):
            metadata = {
                "table_name": name,
                "column_name": column.name,
                "position": position,
            }
            counts = {
                "row_count": len(rows),
                "null_count": sum(row[column.name] is None for row in rows),
            }
            expected.append(
                metadata | counts | {"data_type": column.dataType.simpleString()}
            )
    assert len(expected) == 84
    assert_rows(create_warehouse_tables(spark, odd_warehouse), expected)


def test_create_tables_is_idempotent(spark, tmp_path):
    stations = pa.table(
        {"stationid": ["A"], "lat": [50.0], "long": [8.0], "height": [1.0]}
    )
    pq.write_table(stations, tmp_path / "stations.parquet")
    for _ in range(2):
        create_tables(spark, str(tmp_path))
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in STAGING_TABLES] == [
        0,
        1,
        0,
        0,
        0,
    ]


def test_create_tables_rejects_export_with_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"stationid": [417]}), tmp_path / "stations.parquet")
    with pytest.raises(SchemaMismatchError):
        create_tables(spark, str(tmp_path))


def test_fill_wind_speeds_loads_or_rejects_every_forecast_row(spark, odd_warehouse):
    sandbox = Warehouse(spark, odd_warehouse).sandbox()
    fill_wind_speeds(spark, sandbox.path)
    rejected_rows = sandbox.read("refused_wind_speeds").collect()
    assert {row.reason for row in rejected_rows} == {
        "missing_key",
        "id_too_long",
        "speed_out_of_range",
    }
    assert len(rejected_rows) + sandbox.read("wind_speeds").count() == len(
        read_rows(odd_warehouse, "forecasts")
    )
    assert not Warehouse(spark, odd_warehouse).has("wind_speeds")


def test_materialize_preserves_special_characters_in_column_names(spark):
    df = spark.range(1).selectExpr("id AS `a.b`", "id AS `c``d`")
    assert materialize(df, "names").columns == ["a.b", "c`d"]

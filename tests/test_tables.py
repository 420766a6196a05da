"""Test table recovery from interrupted writes and scratch storage in the shared directory."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from marquee.operators.execution import run_concurrently
from marquee.session import default_settings
from marquee.sources.files import HadoopFileSystem
from marquee.sources.partitions import partition_predicate
from marquee.sources.schemas import LISTING, PARTITION, declare_table
from marquee.sources.scratch import (
    materialize,
    get_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from marquee.sources.tables import Table
from tests.support import list_data_files, make_df, get_physical_plan, values

PARTITIONED_SPEC = declare_table(
    "things", "media_type, year, id BIGINT, note", PARTITION
)
UNPARTITIONED_SPEC = declare_table("flat", "media_type, year, id BIGINT, note")


@pytest.fixture
def rows(spark):
    def make_rows(*pairs):
        return make_df(
            spark,
            PARTITIONED_SPEC,
            [{"media_type": "tv", "year": year, "id": id} for year, id in pairs],
        )

    return make_rows


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda spec=PARTITIONED_SPEC, snapshot=None: Table(
        spark, str(tmp_path), spec, snapshot
    )


def test_missing_table_reads_as_empty_with_its_schema(open_table):
    assert values(open_table().read()) == []
    assert open_table().read().columns == PARTITIONED_SPEC.columns


def test_only_affected_partitions_are_replaced(open_table, rows, tmp_path):
    table = open_table()
    table.overwrite(rows(("0999", 1), ("2025", 2)))
    unaffected_files = list_data_files(tmp_path / "things/media_type=tv/year=0999")
    changed_partitions = table.replace_partitions(rows(("2025", 3), ("2/6%", 4)))
    assert changed_partitions == {("tv", "2025"), ("tv", "2/6%")}
    assert values(table.read(), "year", "id") == [("0999", 1), ("2/6%", 4), ("2025", 3)]
    assert (
        list_data_files(tmp_path / "things/media_type=tv/year=0999") == unaffected_files
    )
    assert not list_data_files(tmp_path / "_drafts")


def test_partition_predicate_is_pushed_down_to_scan(open_table, rows):
    table = open_table()
    table.overwrite(rows(("2024", 1), ("2025", 2)))
    plan = get_physical_plan(table.read().filter(partition_predicate([("tv", "2025")])))
    assert "2025" in plan.split("PartitionFilters:")[1].splitlines()[0]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["partitioned", "flat"]
)
def test_overwrite_replaces_all_rows_unless_input_is_empty(open_table, rows, spec):
    table = open_table(spec)
    assert table.overwrite(rows(("2024", 1)))
    assert not table.overwrite(rows())
    assert values(table.read(), "id") == [1]
    assert table.overwrite(rows(("2025", 2)))
    assert values(table.read(), "id") == [2]


def test_read_falls_back_to_snapshot_only_for_unwritten_partitions(open_table, rows):
    table = open_table(snapshot=lambda: rows(("2023", 1), ("2024", 2), ("2025", 3)))
    table.replace_partitions(rows(("2025", 4)), scope=[("tv", "2024")])
    assert values(table.read(), "id") == [1, 4]
    table.replace_partitions(rows(), scope=[("tv", "2025")])
    assert values(table.read(), "id") == [1]


def test_data_files_use_declared_sort_order(open_table, rows, tmp_path):
    spec = declare_table(
        "ranked", "media_type, year, id BIGINT", PARTITION, greatest_first="id"
    )
    open_table(spec).overwrite(rows(*(("2025", id) for id in (2, None, 3, 1))))
    (file,) = list_data_files(tmp_path)
    assert pq.ParquetFile(tmp_path / file).read()["id"].to_pylist() == [3, 2, 1, None]


def test_overwrite_supersedes_entire_snapshot(open_table, rows):
    table = open_table(snapshot=lambda: rows(("2024", 1), ("2025", 2)))
    table.overwrite(rows(("2025", 3)))
    assert values(table.read(), "id") == [3]


def test_query_failure_leaves_table_unchanged(open_table, rows):
    table = open_table()
    table.overwrite(rows(("2025", 1)))
    failing_df = table.read().selectExpr(
        *PARTITION, "id", "string(raise_error('stop')) AS note"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace_partitions(failing_df)
    assert values(open_table().read(), "id") == [1]


def test_reopening_table_recovers_from_crash_between_delete_and_write(
    open_table, rows, tmp_path, monkeypatch
):
    table = open_table()
    table.overwrite(rows(("2024", 1), ("2025", 2)))
    original_write = DataFrameWriter.parquet

    def interrupt_table_write(writer, path):
        if path == table.path:
            for name in list_data_files(tmp_path / "things/media_type=tv/year=2025"):
                (tmp_path / "things/media_type=tv/year=2025" / name).unlink()
            raise KeyboardInterrupt
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "parquet", interrupt_table_write)
        table.replace_partitions(
            table.read().unionByName(rows(("2025", 3), ("2026", 4)))
        )
    assert values(open_table().read(), "id") == [1, 2, 3, 4]

    open_table().replace_partitions(rows(("2025", 5)))
    assert values(open_table().read(), "id") == [1, 4, 5]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    fs.write_text(f"{tmp_path}/a", "ação")
    with pytest.raises(FileExistsError):
        fs.write_text(f"{tmp_path}/a", "other")
    assert fs.read_text(f"{tmp_path}/a") == "ação"


def test_load_state_falls_back_to_inputs_then_returns_latest_saved_value(scenario):
    scenario.job_file("state/rotation.json", {"movie": 2001})
    assert scenario.run().warehouse.load_state("state/other") is None
    assert scenario.run().warehouse.load_state("state/rotation") == {"movie": 2001}
    for year in range(2002, 2014):
        scenario.run().warehouse.save_state("state/rotation", {"movie": year})
    assert scenario.run().warehouse.load_state("state/rotation") == {"movie": 2013}


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with pytest.raises(ConnectionError), scratch_scope(spark):
        scratch_dir = Path(get_scratch_dir(spark))
        run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert list_data_files(scratch_dir)
        raise ConnectionError
    assert not scratch_dir.exists()
    assert values(outer_df, "id") == [0]


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(set_key)
    with default_settings(spark, {set_key: "77", unset_key: "77"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_tables_can_be_queried_by_name(spark, scenario):
    scenario.store(LISTING, {"id": 1}, {"id": 2, "media_type": "tv"})
    views = scenario.run().warehouse.register_views("dev")
    assert "tb_catalog_data_quality_dev" in views
    assert values(spark.sql("SELECT * FROM tb_catalog_discover_tv_dev"), "id") == [2]

"""Tests for table storage: row replacement, versioning, compaction and reopening."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratemill.functions.dates import DateRange
from ratemill.session import run_concurrently
from ratemill.sources.tables import TableLayout, Table
from ratemill.sources.versioned import VersionedTable
from ratemill.sources.warehouse import Warehouse
from tests.helpers import day, collect_sorted_rows

COLUMNS = "id int, day date, amount int"
DAILY_LAYOUT = TableLayout(COLUMNS, ("id", "day"), partition_by="day")
MONTHLY_LAYOUT = TableLayout(COLUMNS, ("id", "day"), monthly_by="day")


@pytest.fixture
def rows(spark):
    def build_df(*records):
        return spark.createDataFrame(
            [(key, day(day_offset), amount) for key, day_offset, amount in records],
            COLUMNS,
        )

    return build_df


@pytest.mark.parametrize("layout", [DAILY_LAYOUT, MONTHLY_LAYOUT])
def test_replace_preserves_unmatched_rows_and_can_empty_a_partition(
    warehouse, rows, layout
):
    table = warehouse.open(Table, "test", "amounts", layout)
    table.append(
        rows(
            (1, 0, 10), (2, 0, 20), (1, 40, 30), (1, 80, 40), (1, 120, 50), (2, 120, 60)
        )
    )
    (untouched_file,) = (
        table.read().where(F.col("day") == day(80)).select(F.input_file_name()).first()
    )

    table.replace(
        rows((1, 0, 0), (1, 40, 0), (1, 120, 0), (3, 200, 0)).drop("amount"),
        rows((1, 0, 11), (3, 200, 70)),
    )
    assert collect_sorted_rows(table.read().select("amount")) == [
        (11,),
        (20,),
        (40,),
        (60,),
        (70,),
    ]
    assert untouched_file in table.read().inputFiles()


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.open(Table, "test", "amounts", DAILY_LAYOUT)
    table.append(rows((1, 0, 10)))
    with pytest.raises(PySparkException, match="broken"):
        table.overwrite_partitions(
            rows((1, 0, 11)).withColumn("amount", F.raise_error("broken"))
        )
    assert collect_sorted_rows(table.read()) == [(1, day(0), 10)]


def test_append_ignores_uncommitted_files_from_killed_append(warehouse, rows):
    table = warehouse.open(Table, "test", "amounts", DAILY_LAYOUT)
    task_output_path = f"{table.location}/_temporary/0/task_1_0001_m_000000"
    rows((1, 0, 10)).write.partitionBy("day").parquet(task_output_path)
    table.append_new(rows((1, 0, 10), (2, 0, 20)))
    assert collect_sorted_rows(table.read().select("id")) == [(1,), (2,)]


def test_concurrent_appends_preserve_session_config(spark, warehouse, rows):
    tables = [
        warehouse.open(Table, "test", name, DAILY_LAYOUT)
        for name in ("first", "second", "third")
    ]
    original_conf = spark.conf.getAll
    run_concurrently(
        spark, *(partial(table.append, rows((1, 0, 10))) for table in tables)
    )
    assert spark.conf.getAll == original_conf
    assert [table.read().count() for table in tables] == [1, 1, 1]


def test_new_catalog_registers_existing_files(spark, rows, tmp_path):
    root = str(tmp_path / "Bob's rates")
    Warehouse(spark, root).open(Table, "test", "amounts", DAILY_LAYOUT).append(
        rows((1, 0, 10))
    )
    assert collect_sorted_rows(
        Warehouse(spark, root, "adopter")
        .open(Table, "test", "amounts", DAILY_LAYOUT)
        .read()
    ) == [(1, day(0), 10)]


def test_upsert_supersedes_future_dated_version(warehouse, rows):
    table = warehouse.open(VersionedTable, "test", "amounts", MONTHLY_LAYOUT)
    future_version = datetime(2099, 1, 1, tzinfo=UTC)
    table.import_history(
        rows((1, 0, 10), (2, 0, 20)).withColumns(
            {"version": F.lit(future_version), "insert_id": F.col("id")}
        )
    )
    version = table.upsert(rows((1, 0, None)))
    assert version > future_version
    assert collect_sorted_rows(table.read()) == [(1, day(0), None), (2, day(0), 20)]
    assert table.history().count() == 3


def test_sync_writes_only_changes_and_compaction_drops_obsolete_versions(
    warehouse, rows
):
    table = warehouse.open(VersionedTable, "test", "amounts", MONTHLY_LAYOUT)
    table.rebuild(rows((1, 0, 10), (1, 1, None), (1, 2, 30), (1, 40, 40), (2, 1, 50)))
    source_df = rows((1, 1, None), (1, 2, None), (1, 3, 60))
    version = table.sync(
        source_df, DateRange(day(1)), lambda target_df: target_df.where("id = 1")
    )
    expected = collect_sorted_rows(
        rows((1, 0, 10), (1, 1, None), (1, 2, None), (1, 3, 60), (2, 1, 50))
    )
    table.declare_view()
    assert (
        collect_sorted_rows(table.read())
        == expected
        == collect_sorted_rows(warehouse.spark.table(f"{table.name}_current"))
    )
    assert collect_sorted_rows(table.written_at(version).select("day")) == [
        (day(2),),
        (day(3),),
    ]

    table.compact()
    assert (
        collect_sorted_rows(table.read())
        == expected
        == collect_sorted_rows(table.history().select("id", "day", "amount"))
    )


def test_rebuild_replaces_all_rows_and_sorts_each_file(spark, warehouse, rows):
    table = warehouse.open(VersionedTable, "test", "amounts", MONTHLY_LAYOUT)
    table.upsert(rows((1, 0, 1), (1, 100, 1)))
    table.rebuild(rows(*((key * 37 % 200, key % 50, 2) for key in range(200))))
    assert collect_sorted_rows(table.history().groupBy("amount").count()) == [(2, 200)]
    for file in table.history().inputFiles():
        keys = spark.read.parquet(file).select("id", "day").collect()
        assert keys == sorted(keys)


def test_read_shuffles_only_partitions_with_multiple_writes(warehouse, rows, capsys):
    def has_shuffle(date_range: DateRange) -> bool:
        table.read(date_range).explain()
        return "Exchange" in capsys.readouterr().out

    january = DateRange(end=day(30))
    february = DateRange(start=day(31))
    table = warehouse.open(VersionedTable, "test", "amounts", MONTHLY_LAYOUT)
    table.rebuild(rows((1, 0, 10), (1, 40, 20), (2, 40, 30)))
    for amount in (21, 22):
        table.upsert(rows((1, 40, amount)))
        assert not has_shuffle(january) and has_shuffle(february)
        assert collect_sorted_rows(table.read().select("amount")) == [
            (10,),
            (amount,),
            (30,),
        ]
        table.compact()
        assert not has_shuffle(february)
        assert collect_sorted_rows(table.read().select("amount")) == [
            (10,),
            (amount,),
            (30,),
        ]


def test_key_moved_across_partitions_is_deduplicated(warehouse, rows):
    table = warehouse.open(
        VersionedTable,
        "test",
        "amounts",
        TableLayout(COLUMNS, ("id",), monthly_by="day"),
    )
    table.upsert(rows((1, 0, 10)))
    table.upsert(rows((1, 40, 20)))
    assert collect_sorted_rows(table.read()) == [(1, day(40), 20)]
    table.compact()
    assert collect_sorted_rows(table.history().select("amount")) == [(20,)]


def test_compaction_skips_unchanged_partitions(warehouse, rows):
    table = warehouse.open(VersionedTable, "test", "amounts", MONTHLY_LAYOUT)
    table.rebuild(rows((1, 0, 10), (1, 40, 20)))
    table.upsert(rows((1, 40, 21)))
    january_files = table.history(DateRange(end=day(30))).inputFiles()
    table.compact()
    assert table.history(DateRange(end=day(30))).inputFiles() == january_files
    assert collect_sorted_rows(table.history().select("amount")) == [(10,), (21,)]


@pytest.mark.parametrize("stopped_in", ["the copy", "the refill"])
def test_interrupted_compaction_does_not_lose_data(
    spark, warehouse, rows, monkeypatch, stopped_in
):
    table = warehouse.open(VersionedTable, "test", "amounts", MONTHLY_LAYOUT)
    table.rebuild(rows((1, 0, 10), (1, 40, 20)))
    table.upsert(rows((1, 0, 11), (1, 40, 21)))
    original_write_months = VersionedTable._write_months

    def fail_mid_write(self, compacted_df, root):
        if (root == self.location) != (stopped_in == "the refill"):
            return original_write_months(self, compacted_df, root)
        original_write_months(self, compacted_df.where(F.col("day") == day(0)), root)
        compacted_df.drop("month").limit(0).write.mode("overwrite").parquet(
            f"{root}/month={day(31)}"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "_write_months", fail_mid_write)
        table.compact()
    reopened_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    reopened_table = reopened_warehouse.open(
        VersionedTable, "test", "amounts", MONTHLY_LAYOUT
    )
    assert (
        collect_sorted_rows(table.read().select("amount"))
        == collect_sorted_rows(reopened_table.read().select("amount"))
        == [(11,), (21,)]
    )
    reopened_table.upsert(rows((2, 40, 30)))
    assert collect_sorted_rows(reopened_table.read().select("amount")) == [
        (11,),
        (21,),
        (30,),
    ]
    assert not any(
        "compactions" in file for file in reopened_table.history().inputFiles()
    )

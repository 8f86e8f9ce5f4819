"""Test that table writes replace only the targeted data and that interrupted writes leave tables intact."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from downbeat.session import scoped_settings, get_shared_folder
from downbeat.sources import schemas
from downbeat.sources.database import (
    ALL_ROWS_PREDICATE,
    NAME_MATCH_PREDICATE,
    Load,
    embedded_database,
)
from downbeat.sources.keyed import KeyedTable
from downbeat.sources.partitioned import WeeklyTable
from downbeat.sources.versioned import VersionedTable
from downbeat.weeks import WeekRange
from tests import example
from tests.support import day, frame, largest_task_share, collect_sorted_rows

PACKAGE_NOTE_SCHEMA = "package_name string, note string"
KEY_COLUMNS = ["package_name"]


@pytest.fixture
def weekly(spark, tmp_path):
    table = WeeklyTable(
        spark, f"{tmp_path}/a table", schemas.WEEKLY_DOWNLOADS, evolves=True
    )
    assert table.read().isEmpty()
    table.replace_range(
        frame(spark, schemas.WEEKLY_DOWNLOADS, example.WEEKLY[::-1]), WeekRange()
    )
    return table


def test_week_partition_has_one_file_sorted_by_package_name(weekly, tmp_path):
    (file,) = tmp_path.glob("*/package_downloaded_week=2024-01-15/*.parquet")
    assert pq.ParquetFile(file).read()["package_name"].to_pylist() == ["alpha", "beta"]
    assert collect_sorted_rows(weekly.read()) == example.WEEKLY


def test_replace_range_clears_weeks_without_rows_and_preserves_other_partitions(
    spark, weekly, tmp_path
):
    files_outside_range = sorted(tmp_path.glob("*/*=2024-01-2?/*"))
    replacement_df = frame(
        spark,
        schemas.WEEKLY_DOWNLOADS,
        [("new", day("2024-01-08"), 9), ("stray", day("2024-01-22"), 9)],
    )
    weekly.replace_range(
        replacement_df, WeekRange(day("2024-01-01"), day("2024-01-15"))
    )
    unchanged_rows = [row for row in example.WEEKLY if row[1] >= day("2024-01-22")]
    assert collect_sorted_rows(weekly.read()) == [
        *unchanged_rows,
        ("new", day("2024-01-08"), 9),
    ]
    assert sorted(tmp_path.glob("*/*=2024-01-2?/*")) == files_outside_range


@pytest.mark.parametrize("condition", ["false", "downloads > rand() + 100"])
def test_replace_range_with_empty_dataframe_clears_range(spark, weekly, condition):
    empty_df = (
        frame(spark, schemas.WEEKLY_DOWNLOADS, example.WEEKLY)
        .repartition(2)
        .filter(condition)
    )
    weekly.replace_range(empty_df, WeekRange(first=day("2024-01-08")))
    assert collect_sorted_rows(weekly.read()) == example.WEEKLY[:1]


def test_added_column_is_null_in_old_partitions_and_incompatible_schemas_are_rejected(
    spark, weekly
):
    new_week_df = frame(
        spark, schemas.WEEKLY_DOWNLOADS, [("zeta", day("2024-02-05"), 2)]
    )
    weekly.overwrite_partitions(new_week_df.withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError, match="needs the columns"):
        weekly.overwrite_partitions(new_week_df.withColumn("extra", F.lit("text")))
    with pytest.raises(ValueError, match="needs the columns"):
        weekly.overwrite_partitions(new_week_df.drop("downloads"))
    assert collect_sorted_rows(weekly.read()) == [
        *((*row, None) for row in example.WEEKLY),
        ("zeta", day("2024-02-05"), 2, 1),
    ]


def test_empty_load_still_evolves_schema(spark, weekly):
    empty_df = frame(spark, f"{schemas.WEEKLY_DOWNLOADS}, extra int", [])
    weekly.replace_range(empty_df, WeekRange(first=day("2025-01-06")))
    assert collect_sorted_rows(weekly.read()) == [
        (*row, None) for row in example.WEEKLY
    ]


def test_single_week_read_prunes_other_partitions(weekly, tmp_path):
    for pruned_file in tmp_path.glob("*/*=2024-01-0?/*.parquet"):
        pruned_file.write_text("Corrupted on purpose: opening this file would fail.")
    week_df = weekly.read(WeekRange.covering("2024-01-15", "2024-01-15"))
    assert len(week_df.inputFiles()) == 1 and collect_sorted_rows(week_df) == [
        example.WEEKLY[1],
        example.WEEKLY[3],
    ]


def test_versioned_table_reads_latest_version_of_each_week(spark, tmp_path):
    table = VersionedTable(
        spark,
        f"{tmp_path}/a table",
        schemas.WEEKLY_DOWNLOADS,
        "package_downloaded_week",
    )
    new_row = ("new", day("2024-01-08"), 9)
    middle_weeks = WeekRange.covering("2024-01-08", "2024-01-15")
    table.replace_range(frame(spark, table.schema, example.WEEKLY))
    initial_snapshot_df = table.read()
    for rows, weeks in (
        ([new_row], middle_weeks),
        ([new_row], middle_weeks),
        ([], WeekRange(first=day("2024-01-29"))),
    ):
        table.replace_range(frame(spark, table.schema, rows), weeks)

    unchanged_rows = [
        row
        for row in example.WEEKLY
        if row[1] in (day("2024-01-01"), day("2024-01-22"))
    ]
    assert collect_sorted_rows(table.read()) == [
        *unchanged_rows,
        new_row,
    ] and collect_sorted_rows(table.read(middle_weeks)) == [new_row]
    assert collect_sorted_rows(initial_snapshot_df) == example.WEEKLY
    assert table.unused_folders() == list(map(str, tmp_path.glob("*/version=000001_*")))


def test_upsert_replaces_all_rows_for_key_and_compacts_old_versions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), PACKAGE_NOTE_SCHEMA, KEY_COLUMNS, fold_after=2
    )
    expected_by_key = {}
    for step, key in enumerate(["a", None, "a", "b", None, "c", "a", "b"]):
        expected_by_key[key] = [
            (key, f"{step}.{row_index}") for row_index in range(1 + step % 2)
        ]
        table.upsert(frame(spark, PACKAGE_NOTE_SCHEMA, expected_by_key[key]))
        assert set(collect_sorted_rows(table.read())) == {
            row for rows in expected_by_key.values() for row in rows
        }
    assert not list(tmp_path.glob("0000000000-*"))


def test_compaction_preserves_folders_from_previous_writers(spark, tmp_path):
    for note in "1234":
        KeyedTable(
            spark, str(tmp_path), PACKAGE_NOTE_SCHEMA, KEY_COLUMNS, fold_after=1
        ).upsert(frame(spark, PACKAGE_NOTE_SCHEMA, [("a", note)]))
    assert len(list(tmp_path.glob("*-changes-*"))) == 4
    table = KeyedTable(spark, str(tmp_path), PACKAGE_NOTE_SCHEMA, KEY_COLUMNS)
    assert {
        folder in str(table.read().inputFiles()) for folder in table.unused_folders()
    } == {False}


def test_failed_or_replayed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PACKAGE_NOTE_SCHEMA, KEY_COLUMNS)
    table.upsert(frame(spark, PACKAGE_NOTE_SCHEMA, [("a", "first")]), version=0)
    table.upsert(frame(spark, PACKAGE_NOTE_SCHEMA, [("b", "second")]), version=1)
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            table.read().withColumn(
                "note", F.raise_error(F.lit("stopped")).cast("string")
            )
        )
    assert collect_sorted_rows(
        table.upsert(frame(spark, PACKAGE_NOTE_SCHEMA, [("b", "replayed")]), version=1)
    ) == [("b", "second")]
    with pytest.raises(ValueError, match="cannot go back"):
        table.upsert(frame(spark, PACKAGE_NOTE_SCHEMA, []), version=0)
    assert collect_sorted_rows(table.read()) == [("a", "first"), ("b", "second")]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        database.create_table(
            "notes",
            frame(spark, PACKAGE_NOTE_SCHEMA, []),
            KEY_COLUMNS,
            required=KEY_COLUMNS,
        )
        yield database


def test_database_round_trips_edge_case_strings_and_rolls_back_failed_load(
    spark, database
):
    rows = [
        ("", ""),
        ("a", None),
        ("a ", " padded "),
        ("zürich", "😀" * 40_000),
        ("😀", "it's"),
    ]
    for _ in range(2):
        database.load(
            Load("notes", frame(spark, PACKAGE_NOTE_SCHEMA, rows), ALL_ROWS_PREDICATE)
        )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.load(
            *(
                Load(
                    "notes", frame(spark, PACKAGE_NOTE_SCHEMA, [("b", "1")]), predicate
                )
                for predicate in (ALL_ROWS_PREDICATE, None)
            )
        )
    assert collect_sorted_rows(database.read("notes")) == rows


def test_database_upsert_replaces_only_exact_key_matches(spark, database):
    for rows in (
        [("a", "old"), ("a ", "old"), ("b", "old")],
        [("a", None), ("c", "new")],
    ):
        database.load(
            Load("notes", frame(spark, PACKAGE_NOTE_SCHEMA, rows), NAME_MATCH_PREDICATE)
        )
    assert collect_sorted_rows(database.read("notes")) == [
        ("a", None),
        ("a ", "old"),
        ("b", "old"),
        ("c", "new"),
    ]


def test_database_read_balances_partitions_for_keys_with_common_prefix(spark, database):
    rows = [(f"py-'{i:03}", None) for i in range(200)]
    database.load(Load("notes", frame(spark, PACKAGE_NOTE_SCHEMA, rows)))
    assert (
        collect_sorted_rows(database.read("notes")) == rows
        and largest_task_share(database.read("notes")) == 1 / 8
    )


def test_task_retry_does_not_load_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def duplicate_first_write(*args, **kwargs):
        for _ in range(next(write_counts)):
            original_jdbc(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.load(Load("notes", frame(spark, PACKAGE_NOTE_SCHEMA, [("a", "once")])))
    assert collect_sorted_rows(database.read("notes")) == [("a", "once")]


def test_scoped_settings_restores_original_conf(spark):
    original_conf = dict(spark.conf.getAll)
    with scoped_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.openCostInBytes": "1"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert dict(spark.conf.getAll) == original_conf


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///x"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

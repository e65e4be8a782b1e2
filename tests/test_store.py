"""Tests for the versioned table store and the shared working directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from spokewise.plans.merging import KeyedTable, partition_by_id_range
from spokewise.session import shared_folder
from spokewise.sources.store import NULL_PARTITION, Store, Table
from tests.building import parse_date, make_df, values
from tests.comparing import assert_tables_equal

PLAIN = Table("plain")
MONTHLY = Table("monthly", partition_by="month")


@pytest.fixture
def rows(spark):
    def make_monthly_df(*pairs):
        records = [{"month": month and parse_date(month), "n": n} for month, n in pairs]
        return make_df(spark, {"month": "date", "n": "int"}, records)

    return make_monthly_df


def test_missing_table_error_includes_table_name(store, rows):
    with store.commit() as txn:
        txn.replace(PLAIN, rows())
        txn.forget(PLAIN)
    with pytest.raises(FileNotFoundError, match="'plain'"):
        store.current().read(PLAIN)


def test_commits_are_atomic_and_reads_are_snapshot_isolated(store, rows):
    with store.commit() as txn:
        txn.replace(PLAIN, rows(("01-01", 1)))
    pinned_version = store.current()
    with pytest.raises(KeyboardInterrupt), store.commit() as txn:
        txn.replace(PLAIN, rows(("01-01", 2)))
        raise KeyboardInterrupt
    assert values(store.current().read(PLAIN), "n") == [1]
    with store.commit() as txn:
        txn.replace(PLAIN, rows(("01-01", 3)))
    assert values(Store(store.spark, store.root).current().read(PLAIN), "n") == [3]
    assert values(pinned_version.read(PLAIN), "n") == [1]


def test_second_concurrent_commit_fails(spark, store, rows):
    with pytest.raises(FileExistsError), store.commit() as outer_txn:
        outer_txn.replace(PLAIN, rows(("01-01", 1)))
        with Store(spark, store.root).commit() as inner_txn:
            inner_txn.replace(PLAIN, rows(("01-01", 2)))
    assert values(store.current().read(PLAIN), "n") == [2]


def test_partition_overwrite_preserves_other_partitions(store, rows):
    with store.commit() as txn:
        txn.replace(MONTHLY, rows(("01-01", 1), ("02-01", 2), ("03-01", 3), (None, 4)))
    january_paths = store.current().folders(MONTHLY, ["2018-01-01"])
    with store.commit() as txn:
        txn.replace(MONTHLY, rows(("02-01", 5)), ["2018-02-01", "2018-03-01"])
    version = store.current()
    assert values(version.read(MONTHLY), "month", "n") == [
        (None, 4),
        (parse_date("01-01"), 1),
        (parse_date("02-01"), 5),
    ]
    assert values(version.read(MONTHLY, [NULL_PARTITION]), "n") == [4]
    assert version.folders(MONTHLY, ["2018-01-01"]) == january_paths


def test_empty_table_preserves_schema(store, rows):
    with store.commit() as txn:
        txn.replace(MONTHLY, rows())
    assert store.current().read(MONTHLY).dtypes == rows().dtypes


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(store, rows):
    for batch_df in (rows(("01-01", 1), ("02-01", 2)), rows(("02-01", 3))):
        with store.commit() as txn:
            txn.append(MONTHLY, batch_df)
    february_paths = store.current().folders(MONTHLY, ["2018-02-01"])
    store.compact()
    assert values(store.current().read(MONTHLY), "n") == [1, 2, 3]
    assert len(store.current().folders(MONTHLY)) == 2
    assert sorted(store.unused_folders()) == sorted(february_paths)
    assert all(Path(path).exists() for path in february_paths)


def test_store_path_is_not_treated_as_glob(spark, tmp_path, rows):
    store = Store(spark, f"{tmp_path}/tables [new]")
    with store.commit() as txn:
        txn.replace(MONTHLY, rows(("01-01", 1)))
    assert values(store.current().read(MONTHLY), "n") == [1]


def test_csv_table_round_trips_edge_case_strings(spark, store):
    names = [
        None,
        "",
        " padded\t",
        "#first",
        "NULL",
        'a "b", c',
        "back\\",
        "cr\rlf\r\nlf\n",
        "\U0001f6b2",
    ]
    table = Table("names", format="csv")
    with store.commit() as txn:
        txn.replace(
            table,
            make_df(
                spark,
                {"name": "string", "n": "int"},
                [{"name": name} for name in names],
            ),
        )
    assert values(store.current().read(table), "name") == names


def test_keyed_table_stores_current_rows_as_plain_parquet_and_rewrites_only_affected_partitions(
    spark, store
):
    def make_keyed_df(values_by_key: dict):
        return make_df(
            spark,
            {"key": "int", "n": "int"},
            [{"key": key, "n": n} for key, n in values_by_key.items()],
        )

    keyed_table = KeyedTable("keyed", ("key",), partition_by_id_range("key"))
    large_key = 1 << 20
    expected = dict.fromkeys([None, *range(99), large_key], 0)
    with store.commit() as txn:
        keyed_table.upsert(txn, make_keyed_df(expected))
    changes = [
        ([None, 1], {None: 1, 100: 1}),
        (range(2, 90), {2: 3}),
        ([], {-5: 2}),
        ([large_key], {}),
        ([], {}),
    ]
    rewritten_partitions = []
    for deleted_keys, inserted_rows in changes:
        paths_before = set(store.current().folders(keyed_table.table))
        with store.commit() as txn:
            keyed_table.swap(
                txn,
                make_keyed_df(dict.fromkeys(deleted_keys)),
                make_keyed_df(inserted_rows),
            )
        expected = {
            key: n for key, n in expected.items() if key not in deleted_keys
        } | inserted_rows
        assert_tables_equal(
            spark.read.parquet(*store.current().folders(keyed_table.table)),
            make_keyed_df(expected),
        )
        rewritten_partitions.append(
            {
                path.rpartition("=")[2]
                for path in paths_before
                ^ set(store.current().folders(keyed_table.table))
            }
        )
    assert rewritten_partitions == [{"0"}, {"0"}, {"4095"}, {"16"}, set()]


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": checkpoint_dir})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_mock_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    assert Path(shared_folder(make_mock_session("local[2]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", None))

import pytest

from lousa.sources import warehouse as warehouse_module
from lousa.sources.folders import Folder
from lousa.sources.warehouse import Warehouse
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.failures import (
    with_failing_rows,
    stopped_before_commit_of,
    with_each_task_failing_once,
)


@pytest.fixture
def table(warehouse):
    return warehouse.table("pairs")


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key bigint, value string", rows)


def test_table_does_not_exist_until_first_commit(table, pairs):
    with stopped_before_commit_of("pairs"):
        table.replace(pairs((1, "a")))
    assert not table.exists()
    assert table.read_or_empty("key bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_and_interrupted_writes_leave_table_unchanged(table, pairs):
    original_df = table.replace(pairs((1, "old")), label="first")
    with pytest.raises(Exception, match="cannot be computed"):
        table.replace(with_failing_rows(pairs((2, "failed"))), label="second")
    with stopped_before_commit_of("pairs"):
        table.append(pairs((3, "stopped")), label="third")
    assert (collect_sorted_rows(table.read()), table.label()) == ([(1, "old")], "first")

    table.replace(with_each_task_failing_once(pairs((4, "new"), (5, "new"))))
    assert collect_sorted_rows(table.read()) == [(4, "new"), (5, "new")]
    assert collect_sorted_rows(original_df) == [(1, "old")]
    assert table.unused_folders()[0].endswith("/pairs/lousa_write=1")


def test_upsert_replaces_all_rows_for_matching_keys_across_compaction(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERTS", 3)
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d")), ["key"])
    for _ in range(4):
        table.upsert(pairs((1, "e"), (None, "f"), (3, "g"), (3, "h")), ["key"])
        assert_same_rows(
            table.read(), [(1, "e"), (2, "c"), (3, "g"), (3, "h"), (None, "f")]
        )
    assert len(table.unused_folders()) == 4
    with pytest.raises(ValueError, match="only takes upserts"):
        table.append(pairs((4, "i")))


def test_only_specified_partitions_are_replaced_or_cleared(table, pairs):
    table.replace_partitions(pairs((1, "a"), (2, "b"), (3, "c")), "key", [1, 2, 3])
    table.replace_partitions(pairs((2, "d")), "key", [2, 3])
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(pairs((1, "stray")), "key", [2])
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "d")]


def test_empty_table_preserves_schema(table, pairs):
    table.replace(pairs(), partition_by="key")
    assert table.read().dtypes == [("key", "bigint"), ("value", "string")]
    assert table.read().isEmpty()


@pytest.mark.parametrize("name", ["../outside", "a/b", "*", "_hidden", "ação 1"])
def test_table_names_with_special_characters_resolve_inside_warehouse(
    spark, pairs, tmp_path, name
):
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    assert collect_sorted_rows(warehouse.table(name).replace(pairs((1, "a")))) == [
        (1, "a")
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["a warehouse"]


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, table, pairs, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERTS", 3)
    base_df = table.replace(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    for n in range(6):
        table.upsert(pairs((n % 4, f"v{n}")), ["key"])
    assert set(base_df.inputFiles()) < set(table.read().inputFiles())
    assert table.read().count() == 5000
    assert collect_sorted_rows(table.read().filter("key < 4")) == [
        (0, "v4"),
        (1, "v5"),
        (2, "v2"),
        (3, "v3"),
    ]


def test_filesystem_calls_per_write_do_not_grow_with_history(
    table, pairs, tmp_path, monkeypatch
):
    def count_upsert_fs_calls() -> int:
        calls, original_at = [], Folder._at
        with monkeypatch.context() as patch:
            patch.delattr(Folder, "names")
            patch.setattr(
                Folder, "_at", lambda *args: calls.append(args) or original_at(*args)
            )
            table.upsert(pairs((1, "a")), ["key"])
        return len(calls)

    table.replace(pairs((2, "b")))
    baseline_calls = count_upsert_fs_calls()
    table_dir = tmp_path / "warehouse" / "pairs"
    for write_no in range(3, 1000):
        (table_dir / f"lousa_write={write_no}").mkdir()
    # Deliberately truncate the pointer file; recovery costs one directory listing.
    (table_dir / "_last_write").write_text('{"write_')
    table.upsert(pairs((3, "c")), ["key"])
    assert count_upsert_fs_calls() == baseline_calls
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_published_table_is_readable_by_name_for_all_write_modes(
    spark, warehouse, pairs
):
    first_df = pairs((1, "a"), (2, "b"), (3, "c"))
    second_df = pairs((2, "d"), (2, "e"))
    writers = {
        "appended": lambda table, df, _: table.append(df),
        "upserted": lambda table, df, _: table.upsert(
            df.union(pairs((None, "x"))), ["key"]
        ),
        "by_key": lambda table, df, keys: table.replace_partitions(df, "key", keys),
        "emptied": lambda table, df, _: table.replace(
            df.filter("key = 1"), partition_by="key"
        ),
    }
    for name, write in writers.items():
        table = warehouse.table(name)
        for df, keys in [(first_df, [1, 2, 3]), (second_df, [2, 3])]:
            write(table, df, keys)
            table.publish_as(name)
            assert spark.table(name).dtypes == first_df.dtypes
            assert_same_rows(spark.table(name), table.read())

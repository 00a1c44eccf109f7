import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    configured,
    create_df,
    rows_scanned,
    shuffled,
)
from tickloom.operators.lookup import Lookup
from tickloom.scratch import materialize, create_scratch_folder, scratch_scope
from tickloom.sources.store import KeyedTable, ValidatedTable, StoredTable

SCHEMA = "key string, version int, value string"


def test_replace_overwrites_table_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(spark.range(3))
    assert_rows_equal(table.replace(spark.range(5, 7)), [(5,), (6,)])
    assert previous_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1), batch_no=0)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(9).filter("if(id < 8, true, raise_error('stopped'))"),
            batch_no=1,
        )
    assert_rows_equal(table.read(), [(0,)])
    for batch_no in (1, 1, 0):
        table.append(spark.range(1, 2), batch_no)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.batches() == {0, 1}


def test_compacted_table_skips_replay_of_last_batch_without_older_commits(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "table"))
    for batch_no in (0, 1):
        table.append(spark.range(batch_no, batch_no + 1), batch_no)
    table.compact()
    (compacted_dir,) = (
        Path(folder.removeprefix("file:")) for folder in table.folders()
    )
    shutil.copytree(compacted_dir, tmp_path / "copy" / compacted_dir.name)
    copied_table = StoredTable(spark, str(tmp_path / "copy"))
    copied_table.append(spark.range(1, 2), batch_no=1)
    assert_rows_equal(copied_table.read(), [(0,), (1,)])


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_validated_table_splits_accepted_and_quarantined_rows(spark, tmp_path):
    table = ValidatedTable(spark, str(tmp_path))
    table.replace(create_df(spark, "id int, status string", []))
    table.append(
        create_df(spark, "id int, status string", [(1, "ok"), (2, "ok"), (3, "late")])
    )
    assert_rows_equal(table.accepted(), [(1,), (2,)])
    assert_rows_equal(table.quarantine(), [(3, "late")])
    assert_rows_equal(table.counts(), [("ok", 2), ("late", 1)])


@pytest.mark.parametrize("compact_after", [1, 64])
def test_merge_keeps_highest_version_and_tombstones_survive_compaction(
    spark, tmp_path, compact_after
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], compact_after)
    table.create(
        create_df(
            spark,
            SCHEMA,
            [
                ("a", 5, "first"),
                ("b", 5, "first"),
                ("c", 5, "first"),
                (None, 5, "first"),
            ],
        )
    )
    changes_df = create_df(
        spark, SCHEMA, [("a", 7, "void"), (None, 6, "new"), ("d", 1, "new")]
    )
    table.merge(changes_df, delete_where=F.col("value") == "void")
    table.merge(create_df(spark, SCHEMA, [("a", 6, "stale"), ("b", 4, "stale")]))
    assert_rows_equal(
        table.read(),
        [("b", 5, "first"), ("c", 5, "first"), (None, 6, "new"), ("d", 1, "new")],
    )
    assert len(table.folders()) == (1 if compact_after == 1 else 3)


def test_null_delete_condition_keeps_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(
        create_df(spark, SCHEMA, [("a", 1, None)]),
        delete_where=F.col("value") == "void",
    )
    assert_rows_equal(table.read(), [("a", 1, None)])


def test_replace_part_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.create(
        create_df(
            spark,
            SCHEMA,
            [
                ("same", 1, None),
                ("changed", 1, "x"),
                ("gone", 1, "x"),
                ("outside", 2, "x"),
            ],
        )
    )
    new_rows = [("same", 1, None), ("changed", 1, None), ("new", 1, "x")]
    table.replace_part(
        lambda: table.read().filter("version = 1"), create_df(spark, SCHEMA, new_rows)
    )
    assert_rows_equal(table.read(), [*new_rows, ("outside", 2, "x")])
    assert_rows_equal(
        spark.read.parquet(table.folders()[-1]).select("key"),
        [("changed",), ("gone",), ("new",)],
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            scratch_dirs = {
                Path(create_scratch_folder(spark, "test").removeprefix("file:"))
                for _ in range(2)
            }
    assert scratch_dirs == set(tmp_path.iterdir()) and len(scratch_dirs) == 2


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert scoped_dir.exists()
    assert not scoped_dir.exists() and unscoped_df.count() == 3


def _create_large_table(spark, path, **options):
    table = KeyedTable(
        spark,
        str(path),
        ["key"],
        ["version"],
        bucket="pmod(xxhash64(key), 20)",
        **options,
    )
    table.create(
        spark.range(40_000).selectExpr(
            "string(id) AS key", "5 AS version", "md5(string(id)) AS value"
        )
    )
    return table


def test_read_scans_base_rows_once_and_key_lookup_prunes_buckets(spark, tmp_path):
    _create_large_table(spark, tmp_path)
    table = KeyedTable(
        spark, str(tmp_path), ["key"], ["version"], bucket="pmod(xxhash64(key), 7)"
    )
    table.merge(create_df(spark, SCHEMA, [("1", 6, "new"), ("2", 4, "stale")]))
    with rows_scanned(spark) as scan_metrics:
        assert_rows_equal(table.read().filter("length(value) < 32"), [("1", 6, "new")])
    assert 40_000 <= scan_metrics.rows < 40_100
    with rows_scanned(spark) as scan_metrics:
        assert (
            table.read_matching(
                Lookup(create_df(spark, "key string", [("3",)]), "key")
            ).count()
            == 1
        )
    assert scan_metrics.rows < 3000


def test_key_lookup_after_merge_shuffles_only_matching_rows(spark, tmp_path):
    table = _create_large_table(spark, tmp_path)
    changes_df = create_df(spark, SCHEMA, [(str(key), 6, "new") for key in range(100)])
    table.merge(changes_df)
    lookup_keys = Lookup(changes_df.select("key"), "key")
    with shuffled(spark) as shuffle_metrics:
        assert_rows_equal(
            table.read_matching(lookup_keys),
            [(str(key), 6, "new") for key in range(100)],
        )
    assert shuffle_metrics.rows < 1000


def test_create_deduplicates_keys_in_one_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], bucket="key % 5")
    with configured(spark, {"spark.tickloom.taskRows": "1000"}), shuffled(
        spark
    ) as shuffle_metrics:
        table.create(
            spark.range(6000).selectExpr("id % 5000 AS key", "id", "-id AS value"),
            latest_by=["id"],
        )
    assert_rows_equal(table.read(), [(i % 5000, -i) for i in range(1000, 6000)])
    assert shuffle_metrics.rows < 6100


def test_create_keeps_latest_record_for_skewed_key(spark, tmp_path, large_data_plans):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.create(
        spark.range(900).selectExpr("least(id, 2) AS key", "id", "-id AS value"),
        latest_by=["id"],
    )
    assert_rows_equal(table.read(), [(0, 0), (1, -1), (2, -899)])


def test_small_merges_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = _create_large_table(spark, tmp_path, compact_after=4)
    base_dir = table.folders()[0]
    for batch_no in range(14):
        table.merge(
            create_df(spark, SCHEMA, [(str(batch_no), 6, "new")]),
            batch_no,
            delete_where=F.col("key") == "0",
        )
        assert len(table.folders()) <= 4 and len(list(tmp_path.iterdir())) <= 8
    assert table.folders()[0] == base_dir
    assert_rows_equal(
        table.read().groupBy("version").count(), [(5, 40_000 - 14), (6, 13)]
    )


def test_append_compaction_preserves_folders_from_other_runs(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).append(spark.range(1), 0)
    (previous_run_dir,) = tmp_path.iterdir()
    table = StoredTable(spark, str(tmp_path), compact_after=2)
    for batch_no in (1, 2, 2, 3, 4, 4, 5, 6):
        table.append(spark.range(batch_no, batch_no + 1), batch_no)
    assert_rows_equal(table.read(), zip(range(7)))
    assert previous_run_dir.exists() and len(list(tmp_path.iterdir())) <= 6

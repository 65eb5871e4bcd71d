"""Tests for safely overwriting outputs on rerun and for publishing per-batch report snapshots."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from lotline.sources import batch_tables, folders
from lotline.sources.batch_tables import BatchLog, SnapshotTable
from lotline.sources.csv_folders import read_listings_csv, write_csv
from lotline.sources.tables import read_cards, save_table
from tests.support import card, frame


def read_ids(spark, path) -> list[int]:
    return sorted(
        int(row.id) for row in spark.read.csv(str(path), header=True).collect()
    )


@pytest.mark.parametrize("folder_per", [(), ["group"]])
def test_failed_rerun_preserves_previous_output(spark, tmp_path, folder_per):
    df = spark.range(8).withColumn("group", F.col("id") % 2)
    write_csv(df.where("id < 2"), f"{tmp_path}/out", folder_per)
    with pytest.raises(PySparkException, match="disk on fire"):
        write_csv(
            df.where(F.assert_true(F.col("id") < 7, "disk on fire").isNull()),
            f"{tmp_path}/out",
            folder_per,
        )
    assert read_ids(spark, tmp_path / "out") == [0, 1]


def test_failed_commit_rolls_back_to_previous_output(spark, tmp_path, monkeypatch):
    def fail_on_staging_move(spark, path, new_path, move=folders.move):
        if "_draft" in path:
            raise InterruptedError
        move(spark, path, new_path)

    write_csv(spark.range(2), f"{tmp_path}/out")
    monkeypatch.setattr(folders, "move", fail_on_staging_move)
    with pytest.raises(InterruptedError):
        write_csv(spark.range(5), f"{tmp_path}/out")
    assert read_ids(spark, tmp_path / "out") == [0, 1] and not list(
        tmp_path.glob("_draft*")
    )


def simulate_crash_between_renames(monkeypatch, rerun) -> None:
    """Fail a rerun after its first rename and block the rollback, as if the process had been killed."""

    def allow_only_backup_move(spark, path, new_path, move=folders.move):
        if f"/{folders.REPLACED_FOLDER}/" not in new_path:
            raise InterruptedError
        move(spark, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", allow_only_backup_move)
        rerun()


def test_listings_remain_readable_after_crash_between_renames(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/my listings"
    listings_df = spark.range(3).select(F.col("id").cast("string").alias("City"))
    write_csv(listings_df.where("City = '0'"), path)
    simulate_crash_between_renames(monkeypatch, lambda: write_csv(listings_df, path))
    assert not folders.exists(spark, path) and [
        row.City for row in read_listings_csv(spark, path).collect()
    ] == ["0"]
    assert folders.resolve_published_path(spark, f"{tmp_path}/my") == f"{tmp_path}/my"


def test_previous_output_is_readable_after_crash_and_failed_rerun(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/listing_cards.parquet"
    cards_df = frame(spark, "listing_cards", [card(1), card(2), card(3)])
    save_table(cards_df, path)
    simulate_crash_between_renames(
        monkeypatch, lambda: save_table(cards_df.where("card_id = 1"), path)
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        save_table(
            read_cards(spark, str(tmp_path)).where(
                F.raise_error("disk on fire").isNull()
            ),
            path,
        )
    save_table(read_cards(spark, str(tmp_path)).where("card_id > 1"), path)
    assert read_cards(spark, str(tmp_path)).count() == 2 and not list(
        tmp_path.glob("_draft*")
    )
    assert sorted(
        spark.read.parquet(str(backup)).count()
        for backup in tmp_path.glob("_replaced/*")
    ) == [1, 3]

    folders.move(spark, path, f"{tmp_path}/elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_cards(spark, str(tmp_path))


def test_save_table_can_overwrite_its_source_and_keeps_backup(spark, tmp_path):
    df = save_table(spark.range(3), f"{tmp_path}/table")
    assert save_table(df.where("id > 1"), f"{tmp_path}/table/").collect() == [(2,)]
    [backup] = tmp_path.glob(f"{folders.REPLACED_FOLDER}/table-*")
    assert spark.read.parquet(str(backup)).count() == 3


def test_run_expires_only_its_own_old_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(spark.range(1), 0)
    table = SnapshotTable(spark, str(tmp_path), "id bigint", keep=2)
    for batch_id in (0, 1, 2, 3, 4, 4, 1):
        table.publish(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.current().collect() == [(4,)]
    assert sorted(int(path.name[-8:]) for path in tmp_path.glob("batch-*")) == [0, 3, 4]


def test_publish_filesystem_calls_do_not_grow_with_snapshot_count(
    spark, tmp_path, monkeypatch
):
    def count_fs_calls(batch_id: int) -> Counter:
        table = SnapshotTable(spark, f"{tmp_path}/{batch_id}", "id bigint", keep=1)
        for earlier_id in range(batch_id - 1):
            (tmp_path / table.log.folder(earlier_id)).mkdir(parents=True)
            (tmp_path / table.log.folder(earlier_id) / "_SUCCESS").touch()
        table.publish(spark.range(1), batch_id - 1)
        names = (
            "exists",
            "matching_paths",
            "read_note",
            "overwrite_note",
            "remove_own",
        )
        spies = {name: Mock(wraps=getattr(folders, name)) for name in names}
        for name, spy in spies.items():
            monkeypatch.setattr(batch_tables, name, spy)
        table.publish(spark.range(2), batch_id)
        assert table.current().count() == 2
        return Counter({name: spy.call_count for name, spy in spies.items()})

    calls_at_10 = count_fs_calls(10)
    calls_at_1000 = count_fs_calls(1000)
    assert calls_at_10 == calls_at_1000 and (
        calls_at_10["matching_paths"],
        calls_at_10["remove_own"],
    ) == (0, 1)


def test_batch_log_reads_batches_older_than_recent_index_and_tolerates_corrupt_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "RECENT", 2)
    log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 3, 4, 7, 0):
        log.append(spark.range(batch_id, batch_id + 1), batch_id, f"label{batch_id}")
    assert list(log.recent()) == [3, 4, 7] and sorted(log.batches(since=1)) == [
        1,
        3,
        4,
        7,
    ]
    (tmp_path / "_recent.json").write_text("[[3, ")
    assert (log.next_batch(), log.read().count()) == (8, 5)

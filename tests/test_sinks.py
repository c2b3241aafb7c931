"""Tests for sink recovery after failures and for scratch directories under the checkpoint directory."""

import random
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from leafline import storage
from leafline.operators.lookup import SizedTable
from leafline.operators.reshape import create_small_dataframe
from leafline.parallel import run_concurrently
from leafline.plans.training_data import demand_history_upsert
from leafline.plans.training_data_sql import MERGED_HISTORY
from leafline.sinks import keyed_table
from leafline.sinks.batch_log import BatchLog
from leafline.sinks.keyed_table import KeyedTable
from tests.deliveries import DeliverySimulator, Stopped, inject_failure
from tests.support import assert_matches_sql

VERSIONS_SCHEMA = "k int, version int"


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    reader = BatchLog(spark, str(tmp_path))
    with log.writing("z"):
        assert "z" not in reader
    with pytest.raises(Stopped), log.writing("a") as batch_dir:
        storage.write_text(spark, f"{batch_dir}/text", "half")
        raise Stopped
    assert list(reader.batches()) == ["z"]

    with log.writing("a") as batch_dir:
        storage.write_text(spark, f"{batch_dir}/text", "whole")
    assert list(reader.batches()) == ["z", "a"]
    assert storage.read_text(spark, reader.parts("text")[1]) == "whole"


def test_batch_log_rejects_concurrent_writers_and_duplicate_or_invalid_names(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path))
    concurrent_log = BatchLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"), log.writing(
        "slow"
    ), concurrent_log.writing("quick"):
        pass
    for name in ("quick", "../out"):
        with pytest.raises(ValueError), log.writing(name):
            pass
    assert list(log.batches()) == ["quick"]


def test_upserts_and_compactions_keep_latest_version_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 2)
    rng = random.Random(0)
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["k"], ["version"])
    assert table.read().collect() == []

    latest_versions = {}
    for batch_no in range(5):
        rows = [(rng.randrange(12), rng.randrange(100)) for _ in range(10)]
        table.upsert(
            f"batch-{batch_no}", create_small_dataframe(spark, rows, VERSIONS_SCHEMA)
        )
        table.upsert(
            f"batch-{batch_no}",
            create_small_dataframe(spark, [(0, 1_000)], VERSIONS_SCHEMA),
        )
        for key, version in rows:
            latest_versions[key] = max(version, latest_versions.get(key, 0))
        assert sorted(map(tuple, table.read().collect())) == sorted(
            latest_versions.items()
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_upsert_does_not_compact_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 1)
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["k"], ["version"])
    table.create(spark.range(20_000).selectExpr("int(id) AS k", "0 AS version"))
    table.upsert("one", create_small_dataframe(spark, [(5, 1)], VERSIONS_SCHEMA))
    assert list(table.log.batches()) == ["snapshot-0", "one"]


def test_read_scans_and_shuffles_snapshot_once(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["k"], ["version"])
    table.create(
        create_small_dataframe(spark, [(1, 5), (2, 0), (None, 0)], VERSIONS_SCHEMA)
    )
    table.upsert(
        "one",
        create_small_dataframe(spark, [(1, 1), (3, None), (None, 1)], VERSIONS_SCHEMA),
    )
    assert set(table.read().collect()) == {(1, 5), (2, 0), (3, None), (None, 1)}

    table.read().explain()
    operators = re.findall(
        "FileScan|BroadcastExchange|Exchange|SortMergeJoin", capsys.readouterr().out
    )
    # The snapshot is the left side of the only join; the other scan reads the upserted changes.
    assert (
        operators[:2] == ["Exchange", "FileScan"]
        and operators.count("FileScan") == 2
        and "BroadcastExchange" not in operators
    )


def test_read_uses_sort_merge_join_when_changes_exceed_hash_join_limit(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(keyed_table, "HASHED_FILE_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["k"], ["version"])
    table.create(
        create_small_dataframe(spark, [(1, 5), (2, 0), (None, 0)], VERSIONS_SCHEMA)
    )
    table.upsert(
        "one",
        create_small_dataframe(spark, [(1, 1), (3, None), (None, 1)], VERSIONS_SCHEMA),
    )
    assert set(table.read().collect()) == {(1, 5), (2, 0), (3, None), (None, 1)}

    table.read().explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize("listed_keys", [0, 10])
def test_read_matching_returns_state_before_given_batch(
    spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(keyed_table, "LISTED_KEYS", listed_keys)
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["k"], ["version"])
    for version, keys in enumerate([(1, 2, 3), (3,), (1, 4)]):
        table.upsert(
            f"batch-{version}",
            create_small_dataframe(
                spark, [(key, version) for key in keys], VERSIONS_SCHEMA
            ),
        )
    lookup_keys = SizedTable.of(
        create_small_dataframe(spark, [(1,), (3,), (4,)], "k int")
    )
    assert sorted(table.read_matching(lookup_keys, before="batch-2").collect()) == [
        (1, 0),
        (3, 1),
    ]


def test_history_upsert_is_idempotent_across_batches_and_failures(
    spark, odd_dir, tmp_path
):
    deliveries = DeliverySimulator(odd_dir, tmp_path / "data", ["hour_feed"], n_parts=2)
    output_dir = str(tmp_path / "history")
    with inject_failure(storage, "write_text"), pytest.raises(Stopped):
        demand_history_upsert(spark, deliveries.deliver(), output_dir)
    demand_history_upsert(spark, deliveries.folder, output_dir)
    demand_history_upsert(spark, deliveries.deliver(), output_dir)
    paths_before_rerun = sorted(Path(output_dir).iterdir())
    history_df = demand_history_upsert(spark, deliveries.folder, output_dir)
    assert_matches_sql(history_df, MERGED_HISTORY, odd_dir)
    assert sorted(Path(output_dir).iterdir()) == paths_before_rerun
    assert len({Path(file).parent for file in history_df.inputFiles()}) == 1


def test_scratch_scope_removes_only_its_own_scratch_directories(spark):
    outer_df = storage.stage(spark.range(3))
    with storage.scratch_scope(spark):
        durable_df = storage.write_table(
            spark.range(4), storage.new_folder(spark, "kept")
        )
        staged_dfs = [
            storage.stage(spark.range(5)),
            *run_concurrently(spark, [lambda: storage.stage(spark.range(6))]),
        ]
        files = [file for df in staged_dfs for file in df.inputFiles()]
        assert all(
            storage.shared_root(spark).removeprefix("file:") in file for file in files
        )
    assert not any(storage.exists(spark, file) for file in files)
    assert (outer_df.count(), durable_df.count()) == (3, 4)


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    original_df = storage.write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        storage.write_table(spark.range(9), str(tmp_path / "table"))
    assert original_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(cluster_session)

"""Tests for table storage, scratch space and the landing directory."""

import json
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlewick.jobs import exports
from candlewick.plans import ingest, live, market, registry
from candlewick.sources import landing, scratch
from candlewick.sources.folders import Folder
from candlewick.sources.store import KeyedTable, Table
from candlewick.sources.tables import read_table
from tests.samples import create_input_df
from tests.support import assert_same_rows, crash_after


def test_table_starts_empty_and_append_is_idempotent_per_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path / "with space"), "id long, note string")
    assert table.read().collect() == []
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0, None), (1, None)])
    assert_same_rows(table.read(before=1), [(0, None)])


def test_replace_is_atomic_and_retains_superseded_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id long")
    table.append(spark.range(2))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert table.read().count() == 2
    table.replace(spark.range(5))
    assert (table.read().count(), snapshot_df.count()) == (5, 2)
    assert table.superseded() == [f"file:{tmp_path}/batch=0"]
    assert table.current_folders() == [f"file:{tmp_path}/batch=1"]
    table.clear()
    assert table.read().count() == 0


def test_upsert_keeps_one_row_per_key_across_compactions(spark, tmp_path):
    schema = "id long, value string, day date"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], ["day"], fold_every=2)
    expected = {}
    batches = [{1: "a", 2: "b"}, {2: None}, {1: "c", 3: "d"}, {}, {3: "e"}, {4: "f"}]
    for batch_id, changes in enumerate(batches):
        rows = {key: (key, value, date(2024, 1, key)) for key, value in changes.items()}
        table.upsert(spark.createDataFrame(list(rows.values()), schema), batch_id)
        expected |= rows
        assert_same_rows(table.read(), expected.values())
    assert [path[-1] for path in table.superseded()] == ["0", "1", "2", "4"]
    assert_same_rows(
        table.lookup(spark.createDataFrame([expected[1]], schema)), [expected[1]]
    )


def test_appends_are_compacted_and_read_with_one_directory_listing(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a, b"), "id long", fold_every=2)
    for row_id in range(7):
        table.append(spark.range(row_id, row_id + 1))
    assert [path[-1] for path in table.current_folders()] == ["6", "5", "3"]
    with patch.object(
        Folder, "names", autospec=True, side_effect=Folder.names
    ) as mock_names:
        assert_same_rows(table.read(), spark.range(7))
    assert mock_names.call_count == 1
    assert_same_rows(table.read(before=3), spark.range(3))


def test_uncommitted_replace_marker_does_not_hide_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id long")
    table.append(spark.range(2))
    with crash_after(Folder, "touch"), pytest.raises(RuntimeError, match="crash"):
        table.replace(spark.range(9))
    table.append(spark.range(2, 3))
    assert_same_rows(table.read(), spark.range(3))


def test_compaction_does_not_restore_replaced_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id long", fold_every=2)
    for row_id, write in enumerate(
        [table.append, table.append, table.replace, table.append]
    ):
        write(spark.range(row_id, row_id + 1))
    assert_same_rows(table.read(), [(2,), (3,)])


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=str, setCheckpointDir=str
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_cluster_session({}), "work")
    scratch_path = scratch.new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs://name/shared"}), "work"
    )
    assert scratch_path.startswith("hdfs://name/shared/work-")


def test_deliver_files_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    files = [{"file_name": "a-1", "body": "ü\r\n"}] * 2 + [
        {"file_name": "b.gz", "body": ""}
    ]
    landing.deliver_files(
        create_input_df(spark, "landed_files", files), str(tmp_path / "in box")
    )
    written = {path.parent.name: path.read_bytes() for path in tmp_path.rglob("*.txt")}
    assert written == {"file_name=a-1": "ü\r\n\n".encode(), "file_name=b.gz": b"\n"}
    path_traversal_df = create_input_df(
        spark, "landed_files", [{"file_name": "../out", "body": "x"}]
    )
    with pytest.raises(PySparkException, match="not a plain file name"):
        landing.deliver_files(path_traversal_df, str(tmp_path / "in box"))


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_landed_files,
        ingest.build_trade_store,
        ingest.merge_new_trades,
        ingest.raw_to_candle_tables,
        market.dashboard_refresh,
        live.live_volume_bars,
        registry.create_registry,
        registry.enqueue_configs,
        registry.mark_trained,
    ],
)
def test_job_is_idempotent(spark, odd_data, tmp_path, job):
    first_run_rows = job(spark, odd_data.path, str(tmp_path)).collect()
    assert first_run_rows
    assert_same_rows(job(spark, odd_data.path, str(tmp_path)), first_run_rows)


def test_export_sql_binds_parameters_and_writes_json(spark, odd_data, tmp_path):
    exports.register_market_views(read_table(spark, odd_data.path, "raw_trades"))
    statement = "SELECT :name AS asked, count(*) > 0 AS found FROM candles_day WHERE symbol = :name"
    # The second name simulates a SQL injection attempt.
    for batch_id, (name, found) in enumerate(
        [("AAA", True), ("x' OR '1' = '1", False)]
    ):
        exports.export_sql(spark, statement, {"name": name}, str(tmp_path))
        (output_file,) = tmp_path.glob(f"batch={batch_id}/*.json")
        assert json.loads(output_file.read_text()) == {"asked": name, "found": found}

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.faults import stop_before_publishing
from tests.rows import at, event, make_inbox_row, to_iso, collect_tuples
from turnmeter.operators import joins
from turnmeter.operators.reuse import staged
from turnmeter.sources.inbox import inbox_records
from turnmeter.storage import buckets, event_ids, event_keys
from turnmeter.storage import table as tables
from turnmeter.storage.event_store import EventStore
from turnmeter.storage.folders import HadoopPath
from turnmeter.storage.manifests import ConcurrentWriteError
from turnmeter.storage.scratch import SHARED_DIR_CONFIG_KEY, new_scratch_path
from turnmeter.storage.table import Table


def test_table_starts_empty_and_snapshots_are_immutable(spark, tmp_path):
    id_table = Table(spark, tmp_path / "numbers", {"id": "bigint"})
    assert id_table.read().dtypes == [("id", "bigint")] and id_table.read().isEmpty()
    snapshot = id_table.add(spark.range(2))
    id_table.replace(spark.range(5, 6))
    assert collect_tuples(snapshot.read()) == [(0,), (1,)]
    assert collect_tuples(id_table.read()) == [(5,)]
    assert collect_tuples(
        id_table.resumed_from(snapshot.version).add(spark.range(9, 10)).read()
    ) == [(0,), (1,), (9,)]


def test_write_with_failed_task_commits_no_rows(spark, tmp_path):
    id_table = Table(spark, tmp_path, {"id": "bigint"})
    with pytest.raises(Exception, match="bad row"):
        id_table.add(
            spark.range(100, numPartitions=4).selectExpr(
                "if(id = 99, raise_error('bad row'), id) as id"
            )
        )
    assert id_table.read().isEmpty()


def test_write_from_stale_snapshot_is_rejected(spark, tmp_path):
    id_table = Table(spark, tmp_path, {"id": "bigint"})
    stale_snapshot = id_table.snapshot()
    id_table.add(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.add(spark.range(1, 2))
    assert collect_tuples(id_table.read()) == [(0,)]


def test_upserts_match_null_keys_and_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_FOLDERS", 3)
    keyed_table = Table(
        spark, tmp_path, {"key": "string", "value": "int"}, keys=["key"]
    )
    for value, key in enumerate([None, "a", None, "b", "a", "c", "b"]):
        folders = keyed_table.add(
            spark.range(1).select(F.lit(key).alias("key"), F.lit(value).alias("value"))
        ).folders
        assert len(folders) <= 3
    assert collect_tuples(keyed_table.read()) == [
        (None, 2),
        ("a", 4),
        ("b", 6),
        ("c", 5),
    ]


def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_FOLDER_BYTES", 10_000)
    table = Table(spark, tmp_path, {"id": "bigint", "day": "date"}, day_column="day")
    snapshot = table.add(spark.range(9_000).selectExpr("id", "date'2025-07-01' as day"))
    (large_folder,) = snapshot.folders
    batch_df = spark.sql("select -1 as id, date'2025-07-01' as day")
    for batch_id in range(200):
        snapshot = snapshot.add(batch_df, {f"job {batch_id // 100}": batch_id})
        assert len(snapshot.folders) <= tables.MAX_SMALL_FOLDERS + 1
    with mock.patch.object(
        HadoopPath, "exists", autospec=True, side_effect=HadoopPath.exists
    ) as exists_spy:
        assert table.snapshot() == snapshot and exists_spy.call_count <= 16
    assert snapshot.read().count() == 9_200 and large_folder in snapshot.folders
    assert snapshot.has_reached({"job 0": 99, "job 1": 199})


def test_publish_preserves_values_and_is_idempotent(spark, table, tmp_path):
    events = table(
        "usage_events",
        [
            event(ts=at(days=-30), project=""),
            event(ext_id=""),
            event(),
            event(ts=at(days=9)),
        ],
    )
    store = EventStore(spark, tmp_path)
    store.publish(events)
    store.publish(events)
    assert collect_tuples(store.read(), *events.columns) == collect_tuples(events)
    assert (
        len(store.events.snapshot().folders) == len(store.events.snapshot().days()) == 3
    )
    recent_partitions = {
        Path(file).parent.name
        for file in store.read(since=date(2025, 7, 28)).inputFiles()
    }
    assert recent_partitions == {"event_day=2025-07-28", "event_day=2025-08-06"}


def test_first_write_of_key_wins_across_day_partitions(spark, table, tmp_path):
    store = EventStore(spark, tmp_path)
    old_event = event(source="other", ext_id="old", ts=at(days=-400), tokens_in=1)
    store.publish(table("usage_events", [old_event]))
    inbox = [
        make_inbox_row(ext_id="old", tokens_in=2),
        make_inbox_row(ext_id="old", tokens_in=3, source="cursor"),
        make_inbox_row(ext_id="", tokens_in=-4),
        make_inbox_row(ext_id="", tokens_in=5),
        make_inbox_row(ext_id="", tokens_in=6),
        make_inbox_row(tokens_in=7),
        make_inbox_row(tokens_in=7),
    ]
    records = inbox_records(table("event_inbox", inbox))

    with stop_before_publishing("/events"):
        store.load(records)
    assert collect_tuples(store.read(), "event_id") == [(old_event["event_id"],)]

    load_result = store.load(records)
    assert load_result.counts() == {
        "received": 7,
        "rejected": 1,
        "sent": 6,
        "duplicates": 2,
        "inserted": 4,
    }
    assert [
        tokens for _, tokens in collect_tuples(store.read(), "event_id", "tokens_in")
    ] == [1, 3, 5, 7, 7]
    assert collect_tuples(store.load(records).written, "ext_id") == [(None,), (None,)]
    assert collect_tuples(store.quarantine.read(), "origin_no", "reason") == [
        (inbox[2]["inbox_id"], "tokens_in")
    ]


@pytest.mark.parametrize(
    "small_batch_limit", [10, 0], ids=["keys broadcast", "keys shuffled"]
)
def test_key_table_deduplicates_regardless_of_event_age(
    spark, table, tmp_path, monkeypatch, small_batch_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", small_batch_limit)
    monkeypatch.setattr(buckets, "MAX_LISTED_BUCKETS", small_batch_limit)
    store = EventStore(spark, tmp_path)

    def insert_new_keys(keys: str) -> str:
        load_result = store.load(
            inbox_records(
                table("event_inbox", [make_inbox_row(ext_id=key) for key in keys])
            )
        )
        return "".join(key for (key,) in collect_tuples(load_result.written, "ext_id"))

    old_events_df = table(
        "usage_events",
        [event(source="other", ext_id="a", ts=at(days=-900), event_id=-1)],
    )
    store.publish(old_events_df)
    with stop_before_publishing("/events"):
        insert_new_keys("ab")
    assert (insert_new_keys("ab"), insert_new_keys("abc")) == ("b", "c")
    store.publish(old_events_df)
    assert insert_new_keys("abc") == "bc"


def test_small_batch_prunes_stored_key_scan_without_shuffle(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(buckets, "ROW_GROUP_BYTES", 2**14)
    store = EventStore(spark, tmp_path)
    id_col = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    numbered_df = table("usage_events", [event()]).withColumn("event_id", id_col)
    events = numbered_df.withColumn("ext_id", F.md5(F.hex("event_id")))
    store.publish(events)
    keys = event_keys.read_stored_keys(
        store.events.snapshot(), events.filter("event_id <= 20")
    )
    assert len(keys.collect()) == 20

    plan_node = keys._jdf.queryExecution().executedPlan().executedPlan().plan()
    while plan_node.children().nonEmpty():
        plan_node = plan_node.children().head()
    assert plan_node.nodeName().startswith("Scan parquet")
    assert plan_node.metrics().apply("numOutputRows").value() < 20_000


def test_large_day_partition_is_split_with_unique_ids_in_arrival_order(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(event_ids, "ROWS_PER_FILE", 20)
    inbox = [
        make_inbox_row(ts=to_iso(at(seconds=i % 30, days=i // 150))) for i in range(170)
    ]
    written_df = (
        EventStore(spark, tmp_path)
        .load(inbox_records(table("event_inbox", inbox)))
        .written
    )
    sorted_rows = collect_tuples(written_df, "ts", "event_id", "origin_no")
    assert len({event_id for _, event_id, _ in sorted_rows}) == 170
    assert [(ts, origin_no) for ts, _, origin_no in sorted_rows] == collect_tuples(
        written_df, "ts", "origin_no"
    )
    assert len(written_df.inputFiles()) > 3


def test_concurrent_loads_deduplicate_keys_and_compaction_preserves_rows(
    spark, table, tmp_path, monkeypatch
):
    store = EventStore(spark, tmp_path)
    inboxes = [
        table(
            "event_inbox", [make_inbox_row(ext_id="shared"), make_inbox_row(ext_id=key)]
        )
        for key in "abc"
    ]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(store.load, map(inbox_records, inboxes)))
    rows_before = collect_tuples(store.read())
    assert collect_tuples(store.read(), "ext_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("shared",),
    ]
    assert len({row[0] for row in rows_before}) == 4

    monkeypatch.setattr(tables, "MAX_SMALL_FOLDERS", 3)
    assert store.load(inbox_records(inboxes[0])).written.isEmpty()
    assert collect_tuples(store.read()) == rows_before
    assert len(store.read().inputFiles()) == 1


def test_scratch_files_use_shared_dir_and_staged_files_are_cleaned_up(spark):
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY)
    assert new_scratch_path(spark, "rows").startswith(shared_dir)
    paths_before = set(Path(shared_dir).iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert set(Path(shared_dir).iterdir()) > paths_before
    assert set(Path(shared_dir).iterdir()) == paths_before


def test_local_mode_does_not_require_shared_dir(spark):
    session = spark.newSession()
    with mock.patch.object(session.conf, "get", return_value=None):
        with mock.patch.object(
            session.sparkContext, "getCheckpointDir", return_value=None
        ):
            with staged(session.range(3)) as staged_df:
                assert staged_df.count() == 3
                assert (
                    spark.conf.get(SHARED_DIR_CONFIG_KEY)
                    not in staged_df.inputFiles()[0]
                )


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_cluster_without_shared_dir_raises(master):
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        new_scratch_path(cluster_session, "rows")

"""Steps that must not grow faster than the feed. All lines are made up for the tests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from salesflow.operators import clean, quality
from salesflow.plans import stages
from salesflow.schemas import FEED_COLUMNS
from salesflow.session import SMALL_TASKS, defaults
from salesflow.sources.snapshots import SnapshotStore, new_version
from salesflow.sources.tables import spread
from salesflow.streaming import feed as feed_module
from salesflow.streaming import run_feed_stream, run_kpi_stream
from tests.builders import feed, line

TASK_SIZE = "spark.sql.files.maxPartitionBytes"


def test_defaults_leave_the_session_as_it_was(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    with defaults(spark, SMALL_TASKS):
        assert {key: spark.conf.get(key) for key in SMALL_TASKS} == {k: before[k] or v for k, v in SMALL_TASKS.items()}
    assert {key: spark.conf.get(key, None) for key in SMALL_TASKS} == before


def test_only_a_scan_of_few_tasks_is_shuffled_to_spread_it(spark):
    slots = spark.sparkContext.defaultParallelism
    for partitions, after in ((1, slots), (slots // 2, slots // 2), (slots - 1, slots - 1), (slots + 1, slots + 1)):
        assert spread(spark.range(0, 100, 1, partitions)).rdd.getNumPartitions() == after


def test_feed_is_cleaned_in_small_tasks(spark, tmp_path, monkeypatch):
    store, seen, write = SnapshotStore(spark, str(tmp_path)), {}, SnapshotStore.write

    def noted(self, table, *args, **kwargs):
        seen[table] = spark.conf.get(TASK_SIZE, None)
        return write(self, table, *args, **kwargs)
    monkeypatch.setattr(SnapshotStore, "write", noted)
    stages.run_clean(spark, feed(spark, line(), line()), store, new_version(), "key")
    assert seen["clean_stage"] == SMALL_TASKS[TASK_SIZE]


def test_lines_without_copies_are_not_shuffled_to_find_copies(spark):
    rows = feed(spark, line(), line(), line(), line(stock_code=None), line(stock_code=None), line(quantity=9)).select(*FEED_COLUMNS)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if very many lines had copies
    try:
        groups = quality.duplicate_groups_of(rows, FEED_COLUMNS)
        assert sorted(r["_n"] for r in groups.collect()) == [2, 3]
        assert "SortMergeJoin" not in groups._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def _noted_groupings(monkeypatch) -> list[int]:
    """Gets the number of lines of every call that groups whole lines."""
    grouped, count_copies = [], clean.count_copies

    def noted(lines):
        grouped.append(lines.count())
        return count_copies(lines)
    monkeypatch.setattr(clean, "count_copies", noted)
    return grouped


def test_stream_groups_only_lines_that_may_have_copies(spark, tmp_path, monkeypatch):
    grouped = _noted_groupings(monkeypatch)
    feed(spark, line(), line(), line(stock_code="10002"), line(stock_code="10003")).write.parquet(str(tmp_path / "landing"))
    counts = run_feed_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state")).route_counts()
    assert {r["route"]: r["rows"] for r in counts.collect()} == {"raw": 4, "duplicate": 1, "cancellation": 0, "rejected": 0, "clean": 3}
    assert grouped == [2]


def test_clean_stage_groups_only_lines_that_may_have_copies(spark, tmp_path, monkeypatch):
    grouped = _noted_groupings(monkeypatch)
    lines = feed(spark, line(), line(), line(stock_code="10002"), line(stock_code="10003"))
    outcome = stages.run_clean(spark, lines, SnapshotStore(spark, str(tmp_path)), new_version(), "key")
    assert outcome.route_counts == {"raw": 4, "duplicate": 1, "cancellation": 0, "rejected": 0, "clean": 3}
    assert grouped == [2]


def test_streams_run_in_small_tasks(spark, tmp_path, monkeypatch):
    seen = []
    append = feed_module.FeedBatchWriter._append_lines

    def noted(self, typed, version):
        seen.append(typed.sparkSession.conf.get(TASK_SIZE, None))
        return append(self, typed, version)
    monkeypatch.setattr(feed_module.FeedBatchWriter, "_append_lines", noted)
    feed(spark, line()).write.parquet(str(tmp_path / "landing"))
    run_feed_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    assert set(seen) == {SMALL_TASKS[TASK_SIZE]}


def test_dashboard_tells_lines_apart_by_where_a_value_is_missing(spark, tmp_path):
    back = {"invoice_no": "C10000001", "quantity": -1}
    feed(spark, line(**back, stock_code="MUG", description=None), line(**back, stock_code=None, description="MUG")).write.parquet(
        str(tmp_path / "landing"))
    row, = run_kpi_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state")).where(F.col("month") == "2024-01").collect()
    assert (row["cancellations"], row["cancelled_invoices"]) == (-3.0, 1)

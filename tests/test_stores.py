"""Stored tables: reruns replace rather than add, and quarantine splits lines exactly."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from log_rows import rows_of, same_bag
from rasflow.operators.reports import export_record, report_record
from rasflow.plans import batch, history, live, upkeep
from rasflow.sources.history import read_history, write_history
from rasflow.sources.store import ViewStore


def test_history_rerun_replaces_and_fold_appends(spark, small_root, monkeypatch):
    path = tempfile.mkdtemp(prefix="rasflow-history-") + "/events"
    events = history.all_history_events(spark, small_root)
    write_history(events, path)
    write_history(events, path)
    assert read_history(spark, path).count() == events.count()
    recs = live.records(spark, small_root)
    with monkeypatch.context() as stopped:
        # The first try ends between its two writes.
        stopped.setattr(live, "resume_offsets", lambda recs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            live.fold_into_history(recs, path, path + "_offsets", "june")
    folded = live.fold_into_history(recs, path, path + "_offsets", "june")
    assert read_history(spark, path).count() == events.count() + recs.count()
    assert folded.count() == recs.count()
    live.fold_live_into_history(spark, small_root, path, "july")
    upkeep.archive_history(spark, small_root, path)
    assert read_history(spark, path).count() == events.count() + 2 * recs.count()
    months = {r[0] for r in spark.read.parquet(path).select("event_month").distinct().collect()}
    assert None in months and "2005-06" in months


def test_quarantine_splits_every_line_once(spark, odd_root):
    folder = tempfile.mkdtemp(prefix="rasflow-quarantine-")
    parsed = upkeep.parsed_lines(spark, odd_root)
    upkeep.quarantine(parsed, f"{folder}/events", f"{folder}/malformed")
    good = read_history(spark, f"{folder}/events").count()
    bad = spark.read.parquet(f"{folder}/malformed").count()
    assert good + bad == parsed.count() and bad > 0


def test_batch_views_rerun_leaves_views_unchanged(spark, odd_root):
    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-views-"))
    events = history.log_events(spark, odd_root)
    first = rows_of(batch.run_batch_views(spark, events, store))
    second = rows_of(batch.run_batch_views(spark, events, store))
    assert same_bag(first, second)
    assert len(first) == len({(r[0], r[1]) for r in first})
    views = {name for (name,) in rows_of(batch.read_stacked_views(spark, store).select("view").distinct())}
    assert len(views) == 8
    for name in views:
        assert os.path.isdir(store.path(f"views/view={name}"))


def test_report_exports_one_json_document_with_nulls(spark, small_root):
    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-report-"))
    batch.run_batch_views(spark, history.log_events(spark, small_root), store)
    stacked = batch.read_stacked_views(spark, store).where(F.col("view") != "earliest_fatal_kernel_date")
    record = report_record(stacked)
    path = store.path("reports/batch")
    export_record(record, path)
    docs = [line for f in os.listdir(path) if f.endswith(".txt") for line in open(os.path.join(path, f))]
    assert len(docs) == 1
    doc = json.loads(docs[0])
    assert doc["earliest_fatal_kernel_date"] is None
    assert list(doc) == record.columns


def test_text_log_round_trip_keeps_carriage_returns(spark, odd_root):
    from rasflow.functions.rendering import format_log_lines
    from rasflow.sources.text import append_log_text, read_log_text

    lines = format_log_lines(history.archive_events(spark, odd_root))
    path = tempfile.mkdtemp(prefix="rasflow-text-") + "/log"
    append_log_text(lines, path)
    back = read_log_text(spark, path)
    assert same_bag(rows_of(back), rows_of(lines))
    assert back.where(F.col("value").contains("\r")).count() > 0
    append_log_text(lines, path)
    assert read_log_text(spark, path).count() == 2 * lines.count()


def test_batch_job_over_a_text_log(spark, odd_root):
    from rasflow.functions.parsing import parse_log_lines
    from rasflow.sources.text import append_log_text

    lines = history.read_table(spark, odd_root, "log_lines")
    path = tempfile.mkdtemp(prefix="rasflow-textlog-") + "/log"
    append_log_text(lines, path)
    from_text = batch.run_batch_views_from_log(spark, path, ViewStore(tempfile.mkdtemp(prefix="rasflow-a-")))
    from_table = batch.run_batch_views(
        spark, parse_log_lines(lines), ViewStore(tempfile.mkdtemp(prefix="rasflow-b-"))
    )
    assert same_bag(rows_of(from_text), rows_of(from_table))


def test_reports_read_the_named_store_and_no_log(spark, small_root):
    from rasflow.plans import serving

    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-named-"))
    views = rows_of(history.batch_views(spark, small_root, store))
    assert same_bag(rows_of(history.batch_views(spark, small_root, store)), views)
    report = rows_of(serving.batch_report(spark, "/no/such/tables", store))
    assert report == rows_of(serving.batch_report(spark, small_root))

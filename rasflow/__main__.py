"""Run one job from the command line.

    python -m rasflow JOB ROOT [--store PATH] [--show N] [--out PATH] [--master URL]
    python -m rasflow batch_views_from_log LOG --store PATH
    python -m rasflow follow_live LOG_OR_TOPIC --store PATH [--servers HOST:PORT] [--once]

ROOT is the folder holding the tables. The result is shown, or written as
Parquet to PATH. With --store, jobs keep their results in that folder, where a
rerun replaces them, and reports and merges read what is there. follow_live
keeps the live views until it is stopped: from a bus topic if --servers is
given, else from growing text logs.
"""

from __future__ import annotations

import argparse
import inspect

from rasflow.plans import activity, cycle, failures, history, live, live_tables, serving, speed, upkeep
from rasflow.session import build_session
from rasflow.sources.records import read_log_stream
from rasflow.sources.store import ViewStore
from rasflow.streaming.speed import run_speed_views

JOBS = {
    history: """parse_log_lines fatal_error_count resynch_by_month top_dates least_busy_node earliest_occurrence
        level_frequency top_fatal_nodes top_messages fatal_error_count_by_date resynch_by_date_month batch_views
        batch_views_from_log archive_views full_history_views batch_counts approx_top_fatal_nodes
        approx_top_messages approx_top_dates""",
    upkeep: """archive_history history_partition_counts export_log_text publish_log_lines malformed_lines
        parse_null_profile date_datetime_mismatch duplicate_lines""",
    live: """decode_stream_records parse_stream_records stream_duplicate_records event_lateness_profile
        late_event_share fold_live_into_history""",
    live_tables: "clean_live_events live_hourly_levels live_failure_alerts",
    speed: """speed_views speed_views_overwrite speed_views_as_deployed stream_fatal_error_count
        stream_resynch_by_month stream_top_dates stream_least_busy_node stream_counts stream_counts_history
        latest_counts speed_snapshot_history compact_speed_store""",
    serving: """snapshot_error_sum snapshot_resynch_avg snapshot_top_dates snapshot_least_busy_node
        merge_error_counts merge_least_busy_node merge_top_dates batch_report realtime_report merge_counts
        realtime_report_exact""",
    activity: "alert_flag_frequency component_level_counts node_bursts",
    cycle: "layer_cycle",
    failures: "message_patterns node_reliability failure_precursors",
}


def find_job(name: str):
    for module, names in JOBS.items():
        if name in names.split():
            return getattr(module, name)
    raise SystemExit(f"unknown job {name!r}")


def stored_in(job, path: str) -> dict:
    """The arguments by which ``job`` uses the store at ``path``."""
    store = ViewStore(path)
    places = {"hist": store.layer("batch"), "live": store.layer("speed"), "path": store.path("history/events"), "store": store}
    # The first two arguments are the session and what to read.
    used = {name: places[name] for name in list(inspect.signature(job).parameters)[2:] if name in places}
    if not used:
        raise SystemExit(f"{job.__name__} uses no store")
    return used


def follow_live(spark, source: str, path: str, servers: str | None, once: bool) -> None:
    """Keep the four live views in the store at ``path``."""
    if servers:
        records = read_log_stream(spark, source="kafka", subscribe=source, **{"kafka.bootstrap.servers": servers})
    else:
        records = read_log_stream(spark, source, source="text")
    store = ViewStore(path)
    run_speed_views(records, store.layer("speed"), store.path("checkpoints"), {"availableNow": True} if once else None)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rasflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--store")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--servers")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    if args.job == "follow_live":
        if not args.store:
            parser.error("follow_live needs --store")
        spark = build_session("rasflow-follow_live", master=args.master)
        return follow_live(spark, args.root, args.store, args.servers, args.once)
    job = find_job(args.job)
    places = stored_in(job, args.store) if args.store else {}
    result = job(build_session(f"rasflow-{args.job}", master=args.master), args.root, **places)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

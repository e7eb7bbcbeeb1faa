"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from rasflow.__main__ import JOBS, find_job, main
from rasflow.plans import history, serving, speed


def test_finds_jobs_in_every_layer():
    assert find_job("top_dates") is history.top_dates
    assert find_job("speed_snapshot_history") is speed.speed_snapshot_history
    assert find_job("realtime_report_exact") is serving.realtime_report_exact


def test_unknown_job_stops_with_a_message():
    with pytest.raises(SystemExit, match="unknown job"):
        find_job("no_such_job")


def test_every_listed_job_exists_and_helpers_are_no_jobs():
    assert all(callable(find_job(name)) for names in JOBS.values() for name in names.split())
    for helper in ("ViewStore", "use_utc", "log_events"):
        with pytest.raises(SystemExit):
            find_job(helper)


def test_jobs_share_a_store(spark, small_root, tmp_path, capsys):
    log, store = str(tmp_path / "log"), str(tmp_path / "store")
    history.read_table(spark, small_root, "log_lines").write.text(log)
    main(["batch_views_from_log", log, "--store", store])
    main(["follow_live", log, "--store", store, "--once"])
    capsys.readouterr()
    main(["realtime_report", "/no/such/tables", "--store", store])
    assert "errors_count" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="uses no store"):
        main(["top_dates", small_root, "--store", store])

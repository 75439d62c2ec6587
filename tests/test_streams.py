"""Login streams across a restart: nothing repeated, nothing lost."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from skillgrid.jobs import accounts as account_jobs
from skillgrid.sources.tables import read_table, table_path
from skillgrid.streaming import logins
from tests.conftest import data_dir


def _split(source: str, folder: str) -> tuple[str, str]:
    """Two halves of a table as two files, landing one after the other."""
    table = pq.read_table(source)
    half = table.num_rows // 2
    first, second = os.path.join(folder, "part-0.parquet"), os.path.join(folder, "part-1.parquet")
    pq.write_table(table.slice(0, half), first)
    pq.write_table(table.slice(half), second)
    return first, second


def test_lookup_and_hourly_streams_survive_a_restart(spark):
    base = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="logins-")
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    first, second = _split(table_path(base, "login_requests"), staged)
    accounts = read_table(spark, base, "accounts")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    log, log_ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly_ckpt")

    shutil.copyfile(first, os.path.join(landing, "part-0.parquet"))
    logins.stream_login_lookup(spark, landing, accounts, out, ckpt)
    logins.login_attempts_hourly(spark, landing, accounts, log, log_ckpt)
    shutil.copyfile(second, os.path.join(landing, "part-1.parquet"))
    looked_up = logins.stream_login_lookup(spark, landing, accounts, out, ckpt)
    hourly = logins.login_attempts_hourly(spark, landing, accounts, log, log_ckpt)

    batch = account_jobs.lookup_logins(spark, base)
    assert Counter(map(tuple, looked_up.select(*batch.columns).collect())) == Counter(map(tuple, batch.collect()))

    rows = read_table(spark, base, "login_requests").collect()
    names = {r["user_name"] for r in accounts.collect()}
    want = {}
    for r in rows:
        hour = r["attempted_at"].replace(minute=0, second=0, microsecond=0)
        attempts, distinct, unknown = want.get(hour, (0, set(), 0))
        if r["user_name"] is not None:
            distinct = distinct | {r["user_name"]}
        unknown += r["user_name"] is None or r["user_name"] == "" or r["user_name"] not in names
        want[hour] = (attempts + 1, distinct, unknown)
    got = {r["hour_start"]: (r["attempts"], r["distinct_names"], r["unknown_attempts"]) for r in hourly.collect()}
    assert got == {h: (a, len(d), u) for h, (a, d, u) in want.items()}


def test_unknown_name_burst_is_flagged_once_per_window(spark):
    import datetime as dt

    scratch = tempfile.mkdtemp(prefix="bursts-")
    t0 = dt.datetime(2026, 7, 1, 10, 0, 0)
    # Made-up login attempts for the test: six tries of an unknown name in one
    # ten-minute window from two clients, four tries in the next window, a
    # known name tried often, and an empty name tried five times.
    rows = [(i, t0 + dt.timedelta(minutes=i), "guess", f"10.0.0.{i % 2}") for i in range(6)]
    rows += [(10 + i, t0 + dt.timedelta(minutes=10 + i), "guess", "10.0.0.9") for i in range(4)]
    rows += [(20 + i, t0 + dt.timedelta(minutes=i), "kiosk", "10.0.0.5") for i in range(8)]
    rows += [(30 + i, t0 + dt.timedelta(minutes=20 + i), "", None) for i in range(5)]
    attempts = spark.createDataFrame(rows, "attempt_id bigint, attempted_at timestamp, user_name string, client_ip string")
    source = os.path.join(scratch, "attempts")
    attempts.coalesce(1).write.parquet(source)
    accounts = spark.createDataFrame([("kiosk", "E1", "h")], "user_name string, employee_id string, password_hash string")
    emitted = os.path.join(scratch, "emitted")
    got = logins.login_unknown_user_bursts(spark, source, accounts, os.path.join(scratch, "log"),
                                           os.path.join(scratch, "ckpt"), emitted_path=emitted).collect()
    assert sorted((r["window_start"], r["user_name"], r["attempts"], r["clients"]) for r in got) == [
        (t0, "guess", 6, 2), (t0 + dt.timedelta(minutes=20), "", 5, 0)]
    # The last attempt is at t0 + 24 min, so the watermark stands at t0 + 14 min:
    # only the first window is complete and emitted.
    done = spark.read.parquet(emitted).collect()
    assert [(r["window_start"], r["user_name"], r["attempts"], r["clients"]) for r in done] == [(t0, "guess", 6, 2)]

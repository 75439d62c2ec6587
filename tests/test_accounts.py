"""Registration decided in parallel rounds must equal one-at-a-time decisions."""

from __future__ import annotations

import random

import pytest

from skillgrid.jobs import accounts as jobs
from skillgrid.operators.accounts import register_accounts
from skillgrid.sources.tables import read_table
from tests.conftest import data_dir


def sequential_registration(requests, accounts):
    names = {a["user_name"] for a in accounts}
    ids = {a["employee_id"] for a in accounts}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        if any(r[f] is None or r[f] == "" for f in ("user_name", "employee_id", "password_hash")):
            out[r["request_seq"]] = "MISSING_FIELD"
        elif r["user_name"] in names:
            out[r["request_seq"]] = "NAME_TAKEN"
        elif r["employee_id"] in ids:
            out[r["request_seq"]] = "EMPLOYEE_TAKEN"
        else:
            out[r["request_seq"]] = "ACCEPTED"
            names.add(r["user_name"])
            ids.add(r["employee_id"])
    return out


SCHEMA = "request_seq bigint, user_name string, employee_id string, password_hash string"
ACCOUNTS = "user_name string, employee_id string, password_hash string"


def test_registration_golden(spark):
    # Made-up accounts and requests for the test; the hashes are placeholders.
    accounts = spark.createDataFrame([("u0", "E0", "h")], ACCOUNTS)
    requests = spark.createDataFrame([
        (1, "u1", "E1", "h"), (2, "u1", "E2", "h"), (3, "u2", "E2", "h"), (4, "u3", "E0", "h"),
        (5, "u3", "E3", "h"), (6, "u0", "E0", "h"), (7, "", "E7", "h"), (8, " ", "E8", "h"),
        (9, "u9", None, "h")], SCHEMA)
    got = {r["request_seq"]: r["outcome"] for r in register_accounts(requests, accounts).collect()}
    assert got == {1: "ACCEPTED", 2: "NAME_TAKEN", 3: "ACCEPTED", 4: "EMPLOYEE_TAKEN", 5: "ACCEPTED",
                   6: "NAME_TAKEN", 7: "MISSING_FIELD", 8: "ACCEPTED", 9: "MISSING_FIELD"}


def test_registration_long_conflict_chain(spark):
    """Each request waits on the previous one; rounds must still give the sequential answer."""
    accounts = spark.createDataFrame([], ACCOUNTS)
    rows = []
    for i in range(1, 13):
        rows.append((i, f"n{(i + 1) // 2}", f"e{i // 2}", "h"))
    requests = spark.createDataFrame(rows, SCHEMA)
    want = sequential_registration([dict(zip(("request_seq", "user_name", "employee_id", "password_hash"), r))
                                    for r in rows], [])
    got = {r["request_seq"]: r["outcome"] for r in register_accounts(requests, accounts).collect()}
    assert got == want


def test_registration_random_model(spark):
    rng = random.Random(7)
    accounts = [{"user_name": f"u{i}", "employee_id": f"E{i}", "password_hash": "h"} for i in range(5)]
    rows = []
    for seq in range(1, 401):
        name = rng.choice([f"u{rng.randrange(40)}", "admin", "", None, f"U{rng.randrange(5)}"])
        eid = rng.choice([f"E{rng.randrange(40)}", f"E{rng.randrange(40)} ", None])
        rows.append({"request_seq": seq * 3, "user_name": name, "employee_id": eid, "password_hash": "h"})
    got = {r["request_seq"]: r["outcome"] for r in register_accounts(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(accounts, ACCOUNTS)).collect()}
    assert got == sequential_registration(rows, accounts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registration_on_tables_matches_model(spark, folder):
    base = data_dir(folder)
    requests = [r.asDict() for r in read_table(spark, base, "signup_requests").collect()]
    accounts = [r.asDict() for r in read_table(spark, base, "accounts").collect()]
    got = {r["request_seq"]: r["outcome"] for r in jobs.register_accounts(spark, base).collect()}
    assert got == sequential_registration(requests, accounts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_jobs_within_tolerance(spark, folder):
    base = data_dir(folder)
    exact = {r["day"]: r["active_accounts"] for r in jobs.daily_active_accounts(spark, base).collect()}
    for r in jobs.approx_daily_active_accounts(spark, base).collect():
        want = exact[r["day"]]
        if want < 100:
            assert r["active_accounts"] == want
        else:
            assert abs(r["active_accounts"] - want) <= 0.05 * want

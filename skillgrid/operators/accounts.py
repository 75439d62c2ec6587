"""Dashboard accounts: bulk login lookup, registration and login statistics.

User names and employee ids compare exactly (case, spaces, Unicode form). The
accounts table is small next to the request tables, so Spark typically
broadcasts it; where it does not, adaptive execution splits the hot key of
the shared kiosk account on the request side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.time import utc_date
from skillgrid.locations import ensure_checkpoint_dir

REGISTRATION_FIELDS = ("user_name", "employee_id", "password_hash")

MISSING_FIELD = "MISSING_FIELD"
NAME_TAKEN = "NAME_TAKEN"
EMPLOYEE_TAKEN = "EMPLOYEE_TAKEN"
ACCEPTED = "ACCEPTED"


def _known_names(accounts: DataFrame) -> DataFrame:
    """Account names that a lookup can find (never the empty name)."""
    return accounts.where(F.col("user_name").isNotNull() & (F.col("user_name") != F.lit("")))


def lookup_logins(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per login attempt: whether its exact user name is an account, and whose."""
    acc = _known_names(accounts).select(
        F.col("user_name").alias("acc_name"), F.col("employee_id").alias("acc_employee_id"))
    joined = logins.join(acc, logins["user_name"] == acc["acc_name"], "left")
    return joined.select(
        "attempt_id", "user_name",
        F.col("acc_name").isNotNull().alias("found"),
        F.col("acc_employee_id").alias("employee_id"))


def with_known_flag(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Login attempts with `known`: the exact user name belongs to an account."""
    names = _known_names(accounts).select(F.col("user_name").alias("acc_name")).distinct()
    joined = logins.join(names, logins["user_name"] == names["acc_name"], "left")
    return joined.withColumn("known", F.col("acc_name").isNotNull()).drop("acc_name")


def check_registration(requests: DataFrame) -> DataFrame:
    """One row per request and missing field (null or empty; spaces count as present)."""
    flags = F.array_compact(F.array(*[
        F.when(F.col(f).isNull() | (F.col(f) == F.lit("")), F.lit(f)) for f in REGISTRATION_FIELDS]))
    return requests.select("request_seq", F.explode(flags).alias("field")).select(
        "request_seq", "field", F.lit("missing").alias("rule"))


def orphan_accounts(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Accounts whose employee id belongs to no stored employee."""
    ids = employees.select("employee_id")
    return accounts.join(ids, "employee_id", "left_anti").select("user_name", "employee_id")


def account_coverage_by_site(employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per site, how many employees have a dashboard account."""
    with_acc = accounts.select("employee_id").distinct().withColumn("has_account", F.lit(1))
    joined = employees.join(with_acc, "employee_id", "left")
    return joined.groupBy("country", "factory").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("has_account").alias("with_account"),
    ).withColumn("share", F.col("with_account") / F.col("employees"))


def login_activity_per_user(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per typed user name: attempts, first and last attempt, distinct clients, known flag.

    Pre-aggregated per (name, client) first, so the hot kiosk name is combined
    map-side before it shuffles.
    """
    per_client = (logins.where(F.col("user_name").isNotNull())
                  .groupBy("user_name", "client_ip").agg(
                      F.count(F.lit(1)).alias("n"),
                      F.min("attempted_at").alias("first_attempt"),
                      F.max("attempted_at").alias("last_attempt")))
    per_user = per_client.groupBy("user_name").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.min("first_attempt").alias("first_attempt"),
        F.max("last_attempt").alias("last_attempt"),
        F.count("client_ip").alias("clients"))
    names = accounts.select(F.col("user_name").alias("acc_name")).distinct()
    return per_user.join(names, per_user["user_name"] == names["acc_name"], "left").select(
        "user_name", "attempts", "first_attempt", "last_attempt", "clients",
        F.col("acc_name").isNotNull().alias("known"))


def daily_active_accounts(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per UTC day: all attempts, and distinct user names that are accounts."""
    flagged = with_known_flag(logins, accounts).withColumn("day", utc_date(F.col("attempted_at")))
    per_name = flagged.groupBy("day", "user_name", "known").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.count(F.when(F.col("known"), 1)).alias("active_accounts"))


def approx_daily_active_accounts(logins: DataFrame, accounts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact attempts and a HyperLogLog estimate of active accounts.

    The per-day sketches are mergeable, so longer periods can be answered by
    unioning stored sketches instead of rescanning attempts.
    """
    flagged = with_known_flag(logins, accounts).withColumn("day", utc_date(F.col("attempted_at")))
    agg = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.hll_sketch_agg(F.when(F.col("known"), F.col("user_name")), lg_config_k).alias("s"))
    return agg.select("day", "attempts", F.hll_sketch_estimate("s").cast("bigint").alias("active_accounts"))


# ---------------------------------------------------------------- registration

def _missing() -> Column:
    """True when any registration field is null or the empty string."""
    flags = [F.col(f).isNull() | (F.col(f) == F.lit("")) for f in REGISTRATION_FIELDS]
    return reduce(lambda a, b: a | b, flags)


def register_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide registration requests as if one at a time in request_seq order.

    Rules per request: MISSING_FIELD when a field is null or empty; else
    NAME_TAKEN when an existing account or an earlier accepted request holds
    the name; else EMPLOYEE_TAKEN likewise for the employee id; else ACCEPTED.
    Rejected requests reserve nothing.

    The sequential rule is evaluated in parallel rounds. Among undecided
    requests, one that is the earliest both for its name and for its
    employee id is accepted: every earlier request sharing a key is already
    decided, and none was accepted. Every later undecided request sharing a
    key with it is then rejected. Each round accepts at least the earliest
    undecided request, so the loop ends; on real data a few rounds suffice.
    A chain of requests that each block the next needs one round per link;
    no parallel method avoids that in general, because the sequential rule
    computes the lexicographically first maximal matching between names and
    employee ids, a P-complete problem.
    Each round costs two grouped minimums and two anti joins, and the
    undecided set is checkpointed to the session's checkpoint folder so the
    lineage does not grow with the rounds.

    Returns request_seq, user_name, employee_id, password_hash, outcome.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    base = requests.select("request_seq", *REGISTRATION_FIELDS)
    missing = base.where(_missing()).withColumn("outcome", F.lit(MISSING_FIELD))
    valid = base.where(~_missing())

    taken_names = accounts.select(F.col("user_name").alias("name")).distinct()
    taken_ids = accounts.select(F.col("employee_id").alias("eid")).distinct()
    undecided = (valid.join(taken_names, valid["user_name"] == taken_names["name"], "left_anti")
                 .join(taken_ids, valid["employee_id"] == taken_ids["eid"], "left_anti")
                 .select("request_seq", "user_name", "employee_id")).checkpoint()

    accepted_parts = []
    while not undecided.isEmpty():
        first_by_name = undecided.groupBy("user_name").agg(F.min("request_seq").alias("first_name"))
        first_by_id = undecided.groupBy("employee_id").agg(F.min("request_seq").alias("first_id"))
        ranked = undecided.join(first_by_name, "user_name").join(first_by_id, "employee_id")
        winners = ranked.where((F.col("request_seq") == F.col("first_name"))
                               & (F.col("request_seq") == F.col("first_id"))).select(
            "request_seq", "user_name", "employee_id").checkpoint()
        accepted_parts.append(winners)
        undecided = (ranked.where((F.col("request_seq") != F.col("first_name"))
                                  | (F.col("request_seq") != F.col("first_id")))
                     .select("request_seq", "user_name", "employee_id")
                     .join(winners.select("user_name"), "user_name", "left_anti")
                     .join(winners.select("employee_id"), "employee_id", "left_anti")
                     .checkpoint())

    if accepted_parts:
        accepted_keys = accepted_parts[0]
        for part in accepted_parts[1:]:
            accepted_keys = accepted_keys.unionByName(part)
    else:
        accepted_keys = valid.select("request_seq", "user_name", "employee_id").limit(0)
    accepted_keys = accepted_keys.checkpoint()
    accepted = valid.join(accepted_keys.select("request_seq"), "request_seq", "left_semi").withColumn(
        "outcome", F.lit(ACCEPTED))

    # A rejected request is NAME_TAKEN when an account or an earlier accepted
    # request holds its name; otherwise its employee id was the obstacle.
    rejected = valid.join(accepted_keys.select("request_seq"), "request_seq", "left_anti")
    holders = accepted_keys.select(F.col("user_name").alias("h_name"), F.col("request_seq").alias("h_seq"))
    existing = taken_names.withColumn("existing", F.lit(True))
    labelled = (rejected
                .join(holders, rejected["user_name"] == holders["h_name"], "left")
                .join(existing, rejected["user_name"] == existing["name"], "left"))
    name_taken = F.col("existing").isNotNull() | (F.col("h_seq") < F.col("request_seq"))
    rejected_out = labelled.select(
        "request_seq", *REGISTRATION_FIELDS,
        F.when(name_taken, F.lit(NAME_TAKEN)).otherwise(F.lit(EMPLOYEE_TAKEN)).alias("outcome"))
    return missing.unionByName(accepted).unionByName(rejected_out)


def accepted_accounts(outcomes: DataFrame) -> DataFrame:
    """The accounts that accepted requests add, password hash unchanged."""
    return outcomes.where(F.col("outcome") == F.lit(ACCEPTED)).select(*REGISTRATION_FIELDS)


def signup_outcomes_daily(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests per UTC day of arrival and outcome."""
    days = requests.select("request_seq", utc_date(F.col("requested_at")).alias("day"))
    return outcomes.join(days, "request_seq").groupBy("day", "outcome").agg(
        F.count(F.lit(1)).alias("requests"))

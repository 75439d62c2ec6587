"""Account jobs: login lookups and statistics, registration and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgrid.jobs.common import publish_and_read, tables
from skillgrid.operators import accounts as acc


def lookup_logins(spark: SparkSession, base: str) -> DataFrame:
    """One row per login attempt: whether its exact user name is an account, and whose."""
    return acc.lookup_logins(*tables(spark, base, "login_requests", "accounts"))


def check_registration(spark: SparkSession, base: str) -> DataFrame:
    """One row per request and missing field (null or empty; spaces count as present)."""
    return acc.check_registration(*tables(spark, base, "signup_requests"))


def orphan_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose employee id belongs to no stored employee."""
    return acc.orphan_accounts(*tables(spark, base, "accounts", "employees"))


def account_coverage_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Per site, how many employees have a dashboard account."""
    return acc.account_coverage_by_site(*tables(spark, base, "employees", "accounts"))


def login_activity_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per typed user name: attempts, first and last attempt, distinct clients, known flag."""
    return acc.login_activity_per_user(*tables(spark, base, "login_requests", "accounts"))


def daily_active_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: all attempts, and distinct user names that are accounts."""
    return acc.daily_active_accounts(*tables(spark, base, "login_requests", "accounts"))


def approx_daily_active_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: exact attempts and a HyperLogLog estimate of active accounts."""
    return acc.approx_daily_active_accounts(*tables(spark, base, "login_requests", "accounts"))


def register_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Decide every request, then publish accounts plus the accepted requests.

    The new accounts version is the old one with the accepted rows appended;
    existing accounts are never changed.
    """
    requests, accounts = tables(spark, base, "signup_requests", "accounts")
    outcomes = acc.register_accounts(requests, accounts)
    decided = publish_and_read(spark, outcomes, "registration_outcomes")
    publish_and_read(spark, accounts.unionByName(acc.accepted_accounts(decided)), "accounts")
    return decided.select("request_seq", "user_name", "employee_id", "outcome")


def signup_outcomes_daily(spark: SparkSession, base: str) -> DataFrame:
    """Registration requests per UTC day and outcome."""
    requests, accounts = tables(spark, base, "signup_requests", "accounts")
    outcomes = acc.register_accounts(requests, accounts)
    return acc.signup_outcomes_daily(outcomes, requests)

"""Request-log reports: worked cases and agreement with SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cirrus.operators import routes as ops
from cirrus.plans import routes as jobs

from conftest import assert_same_rows, oracle


def test_coverage_counts_and_verdict(spark):
    when = dt.datetime(2026, 1, 1, 10, 30)
    # Made-up replies for the test, including a timeout, an error page and padded text.
    rows = [
        (1, "web", "f0", "Hello! You are 10.0.0.1 and requested / from 10.0.1.1 (b-1)", when),
        (2, "web", "f1", "  Hello! You are 10.0.0.2 and requested / from 10.0.1.1 (b-1)\n", when),
        (3, "web", "f0", "Hello! You are 10.0.0.1 and requested / from 10.0.1.2 (b-2)", when),
        (4, "web", "f1", "Hello! You are 10.0.0.2 and requested / from 10.0.1.2 (b-2)", when),
        (5, "web", "f1", None, when),
        (6, "web", "f1", "<html>502 Bad Gateway</html>", when),
        (7, "api", "f0", "Hello! You are 10.0.0.1 and requested / from 10.0.1.9 (b-9)", when),
        (8, "other", "f0", "Hello! You are 10.0.0.1 and requested / from 10.0.1.9 (b-9)", when),
    ]
    replies = spark.createDataFrame(rows, "request_id long, deployment string, frontend string, reply string, sent_at timestamp")
    deployments = spark.createDataFrame(
        [("web", 2, 2, "ns"), ("api", 1, 2, "ns"), ("idle", 1, 1, "ns")],
        "deployment string, frontends int, backends int, namespace string",
    )
    got = {r.deployment: tuple(r)[1:] for r in ops.replica_coverage(replies, deployments).collect()}
    assert got["web"] == (6, 2, 2, 4, 4, True)
    assert got["api"] == (1, 1, 1, 1, 1, False)
    assert got["idle"] == (0, 0, 0, 0, 0, False)
    assert "other" not in got
    reasons = {r.request_id: r.reason for r in ops.unparsed_replies(replies).collect()}
    assert reasons == {5: "timeout", 6: "unparsed"}


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.replica_coverage, jobs.REPLICA_COVERAGE_SQL),
        (jobs.distinct_routes, jobs.DISTINCT_ROUTES_SQL),
        (jobs.backend_balance, jobs.BACKEND_BALANCE_SQL),
        (jobs.route_matrix, jobs.ROUTE_MATRIX_SQL),
        (jobs.failed_requests_by_hour, jobs.FAILED_REQUESTS_BY_HOUR_SQL),
        (jobs.unparsed_replies, jobs.UNPARSED_REPLIES_SQL),
    ],
)
def test_route_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


def test_hours_are_utc_whatever_the_session_zone(spark):
    when = dt.datetime(2026, 1, 1, 10, 45, tzinfo=dt.timezone.utc)
    rows = [(1, "web", "f0", None, when), (2, "web", "f0", "Hello! You are a and requested / from b (c)", when)]
    replies = spark.createDataFrame(rows, "request_id long, deployment string, frontend string, reply string, sent_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = ops.failed_requests_by_hour(replies).select(
            "requests", "failed", "rate", F.unix_seconds("hour").alias("hour_s")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.requests, r.failed, r.rate, r.hour_s) for r in got] == [(2, 1, 0.5, int(dt.datetime(2026, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp()))]

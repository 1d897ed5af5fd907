"""Request-log reports for load-balanced deployments.

``replies`` holds one row per test request (request_id, deployment, frontend,
reply, sent_at); the reply text names the serving backend. Every report is a
grouped aggregation; distinct counts are computed by Spark's expand-and-aggregate
plan, which first de-duplicates on (deployment, value) so a deployment taking most
requests is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.replies import REPLY_PARTS, reply_part, reply_parses, trimmed_reply, utc_hour
from cirrus.operators.ordered import number_rows, with_earlier


def parse_replies(replies: DataFrame) -> DataFrame:
    """Requests whose reply parses, with its four parts and its trimmed text."""
    reply = F.col("reply")
    return replies.where(reply_parses(reply)).select(
        "request_id", "deployment", "frontend", "sent_at",
        *[reply_part(reply, p).alias(p) for p in REPLY_PARTS],
        trimmed_reply(reply).alias("text"),
    )


def replica_coverage(replies: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per listed deployment: requests, distinct frontends, backends, reply texts and pairings, and pass/fail.

    A deployment passes when the distinct frontends and backends equal the expected
    replica counts and every expected frontend-backend pairing was seen.
    """
    ok = reply_parses(F.col("reply"))
    reply = F.col("reply")
    facts = replies.select(
        "deployment",
        "frontend",
        F.when(ok, reply_part(reply, "backend")).alias("backend"),
        F.when(ok, trimmed_reply(reply)).alias("text"),
        F.when(ok, reply_part(reply, "client_ip")).alias("client_ip"),
    )
    counts = facts.groupBy("deployment").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("frontend").alias("frontends"),
        F.count_distinct("backend").alias("backends"),
        F.count_distinct("text").alias("reply_texts"),
        F.count_distinct("client_ip", "backend").alias("pairings"),
    )
    return coverage_report(counts, deployments)


def coverage_report(counts: DataFrame, deployments: DataFrame) -> DataFrame:
    """Join per-deployment counts to the expected replicas and decide pass or fail."""
    expected = deployments.select(
        "deployment", F.col("frontends").alias("want_frontends"), F.col("backends").alias("want_backends")
    )
    joined = expected.join(counts, "deployment", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("requests", "frontends", "backends", "reply_texts", "pairings")]
    report = joined.select("deployment", "want_frontends", "want_backends", *filled)
    passed = (
        (F.col("frontends") == F.col("want_frontends"))
        & (F.col("backends") == F.col("want_backends"))
        & (F.col("pairings") == F.col("want_frontends") * F.col("want_backends"))
    )
    return report.select(
        "deployment", "requests", "frontends", "backends", "reply_texts", "pairings", passed.alias("passed")
    )


def distinct_routes(replies: DataFrame) -> DataFrame:
    """Distinct (deployment, client_ip, path, server_ip, backend) routes among parsed replies."""
    return parse_replies(replies).select("deployment", *REPLY_PARTS).distinct()


def backend_balance(replies: DataFrame) -> DataFrame:
    """Per deployment and backend: replies, share of the deployment, and share relative to an even spread."""
    per_backend = parse_replies(replies).groupBy("deployment", "backend").agg(F.count(F.lit(1)).alias("n"))
    dep = Window.partitionBy("deployment")
    share = F.col("n") / F.sum("n").over(dep)
    return per_backend.select(
        "deployment", "backend", "n",
        share.alias("share"),
        (share * F.count(F.lit(1)).over(dep)).alias("ratio_to_even"),
    )


def route_matrix(replies: DataFrame) -> DataFrame:
    """Requests per (deployment, frontend pod, backend pod) pair seen."""
    return parse_replies(replies).groupBy("deployment", "frontend", "backend").agg(F.count(F.lit(1)).alias("n"))


def failed_requests_by_hour(replies: DataFrame) -> DataFrame:
    """Per deployment and UTC hour: requests, requests without a usable reply, and their rate."""
    failed = ~reply_parses(F.col("reply"))
    per_hour = replies.groupBy("deployment", utc_hour(F.col("sent_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(failed, 1)).alias("failed")
    )
    return per_hour.withColumn("rate", F.col("failed") / F.col("requests"))


def unparsed_replies(replies: DataFrame) -> DataFrame:
    """Requests whose reply is missing (timeout) or not of the expected form (unparsed)."""
    reply = F.col("reply")
    reason = F.when(reply.isNull(), F.lit("timeout")).when(~reply_parses(reply), F.lit("unparsed"))
    return replies.select("request_id", "deployment", "frontend", "reply", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


LAST_REPLIES = "deployment string, backend string, reply struct<pos:long,request_id:long,sent_at:timestamp>"


def outage_step(requests: DataFrame, last: DataFrame, deployments: DataFrame, factor: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Carry the search for silent backends on over new requests, which must follow all earlier ones.

    ``last`` holds what is known so far: the last reply of every backend with its place among
    the replies of its deployment. A backend is out when its deployment got more than ``factor``
    times as many replies from others as it should have backends, before the next from this one.

    Returns outages that ended with these requests, those that still last, and the new ``last``.
    """
    reply = F.col("reply")
    heard = requests.where(reply_parses(reply)).join(deployments.select("deployment").distinct(), "deployment", "left_semi")
    heard = heard.select("deployment", reply_part(reply, "backend").alias("backend"), "request_id", "sent_at")
    heard = number_rows(heard, ["deployment"], ["sent_at", "request_id"])
    before = last.groupBy("deployment").agg(F.max("reply.pos").alias("before"))
    pos = (F.col("pos") + F.coalesce("before", F.lit(0))).alias("pos")
    placed = heard.join(before, "deployment", "left").select("deployment", "backend", F.struct(pos, "request_id", "sent_at").alias("reply"))
    both = last.unionByName(placed).withColumn("pos", F.col("reply.pos"))
    known = with_earlier(both, ["deployment", "backend"], ["pos"], {"former": ("max", "reply")}).checkpoint()
    newest = known.groupBy("deployment", "backend").agg(F.max("reply").alias("reply")).checkpoint()
    total = newest.groupBy("deployment").agg(F.max("reply.pos").alias("total"))
    bound = deployments.select("deployment", (F.col("backends") * factor).alias("bound"))

    def outages(rows: DataFrame, former: str, back: Column, missed: Column) -> DataFrame:
        found = rows.join(bound, "deployment").withColumn("missed", missed).where(F.col("missed") > F.col("bound"))
        named = [F.col(f"{former}.request_id").alias("last_request"), F.col(f"{former}.sent_at").alias("last_seen")]
        return found.select("deployment", "backend", *named, back.cast("timestamp").alias("back"), "missed")

    ended = outages(known.where(F.col("former").isNotNull()), "former", F.col("reply.sent_at"), F.col("pos") - F.col("former.pos") - 1)
    lasting = outages(newest.join(total, "deployment"), "reply", F.lit(None), F.col("total") - F.col("reply.pos"))
    return ended, lasting, newest

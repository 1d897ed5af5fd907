"""Streaming jobs: equal to the batch reports, across batches, stops and restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
from decimal import Decimal
import pytest

from cirrus.operators import routes
from cirrus.plans import streaming as jobs
from cirrus.sources.measurements import append_measurements, read_measurement_table
from cirrus.sources.versions import read_latest
from cirrus.streaming import jobs as st

from conftest import assert_same_rows, oracle


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.ingest_measurements, jobs.INGEST_MEASUREMENTS_SQL),
        (jobs.streaming_series_summary, jobs.STREAMING_SERIES_SUMMARY_SQL),
        (jobs.streaming_word_count, jobs.STREAMING_WORD_COUNT_SQL),
        (jobs.streaming_replica_coverage, jobs.STREAMING_REPLICA_COVERAGE_SQL),
        (jobs.backend_outages, jobs.BACKEND_OUTAGES_SQL),
    ],
)
def test_streaming_jobs_match_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir).collect(), oracle(small_dir, sql))


def deliver(source: str, landing: str, name: str, order: str, parts: int) -> list[str]:
    """Split a table into ``parts`` delivery files in ``order`` and return their paths (not yet in landing)."""
    table = pq.read_table(source).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f".staged-{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def release(path: str) -> None:
    os.rename(path, path.replace(".staged-", "", 1))


def test_ingest_resumes_without_loss_or_repeats(spark, mid_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = deliver(os.path.join(mid_dir, "measurements.parquet"), str(landing), "feed", "arrived_at", 6)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for path in staged[:2]:
        release(path)
    st.ingest_measurements(st.file_stream(spark, str(landing), st.FEED_SCHEMA, files_per_batch=1), table, checkpoint)
    # A restart with nothing new changes nothing.
    st.ingest_measurements(st.file_stream(spark, str(landing), st.FEED_SCHEMA, files_per_batch=1), table, checkpoint)
    for path in staged[2:]:
        release(path)
    # The stream is started again, as after a stop, and resumes from its checkpoint.
    st.ingest_measurements(st.file_stream(spark, str(landing), st.FEED_SCHEMA, files_per_batch=2), table, checkpoint)
    assert_same_rows(read_measurement_table(spark, table).collect(), oracle(mid_dir, jobs.INGEST_MEASUREMENTS_SQL))


def test_word_count_resumes(spark, mid_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = deliver(os.path.join(mid_dir, "corpus_lines.parquet"), str(landing), "lines", "line_id", 4)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    release(staged[0])
    st.word_count_stream(st.file_stream(spark, str(landing), st.LINE_SCHEMA, files_per_batch=1), table, checkpoint)
    for path in staged[1:]:
        release(path)
    st.word_count_stream(st.file_stream(spark, str(landing), st.LINE_SCHEMA, files_per_batch=1), table, checkpoint)
    assert_same_rows(read_latest(spark, table).collect(), oracle(mid_dir, jobs.STREAMING_WORD_COUNT_SQL))


def test_summary_and_coverage_resume(spark, mid_dir, tmp_path):
    for name, schema, order, run, sql in [
        ("measurements", st.FEED_SCHEMA, "arrived_at", "summary", jobs.STREAMING_SERIES_SUMMARY_SQL),
        ("replies", st.REPLY_SCHEMA, "sent_at", "coverage", jobs.STREAMING_REPLICA_COVERAGE_SQL),
    ]:
        landing = tmp_path / f"landing-{name}"
        landing.mkdir()
        staged = deliver(os.path.join(mid_dir, f"{name}.parquet"), str(landing), name, order, 3)
        table, checkpoint = str(tmp_path / f"table-{name}"), str(tmp_path / f"checkpoint-{name}")
        deployments = spark.read.parquet(os.path.join(mid_dir, "deployments.parquet"))
        for path in staged:
            release(path)
            stream = st.file_stream(spark, str(landing), schema, files_per_batch=1)
            if run == "summary":
                st.series_summary_stream(stream, table, checkpoint)
            else:
                st.replica_coverage_stream(stream, deployments, table, checkpoint)
        assert_same_rows(read_latest(spark, table).collect(), oracle(mid_dir, sql))


def test_ingest_series_files_across_restarts(spark, tmp_path):
    # Made-up deliveries: each batch folder holds new files with newly appended samples.
    root = tmp_path / "series"
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def deliver(rel: str, body: str) -> None:
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("time,value\n" + body)

    deliver("b1/virt/host1/kvm-disk-random.csv", "1545000000,581\n1545003600,576.5\n")
    deliver("b1/cloud/vm1/ec2-cpu.csv", "1545000000,2132811.123")
    st.ingest_measurements(st.series_file_stream(spark, str(root), files_per_batch=1), table, checkpoint)
    # The next batch repeats one sample, adds others, and holds a malformed file name.
    deliver("b2/virt/host1/kvm-disk-random.csv", "1545003600,576.5\n1545007200,590.125\n")
    deliver("b2/virt/host2/kvm-disk-random.csv", "1545007200,590.125\n1545007200,590.125\n")
    deliver("b2/virt/host2/kvmfork.csv", "1,2\n")
    st.ingest_measurements(st.series_file_stream(spark, str(root), files_per_batch=1), table, checkpoint)
    got = sorted(tuple(r) for r in read_measurement_table(spark, table).collect())
    assert got == [
        ("cloud", "vm1", "ec2", "cpu", 1545000000, Decimal("2132811.123")),
        ("virt", "host1", "kvm", "disk-random", 1545000000, Decimal("581.000")),
        ("virt", "host1", "kvm", "disk-random", 1545003600, Decimal("576.500")),
        ("virt", "host1", "kvm", "disk-random", 1545007200, Decimal("590.125")),
        ("virt", "host2", "kvm", "disk-random", 1545007200, Decimal("590.125")),
    ]


def test_ingest_reads_folder_tables_and_shares_its_table(spark, small_dir, tmp_path):
    source = spark.read.parquet(os.path.join(small_dir, "measurements.parquet"))
    source.repartition(3).write.parquet(str(tmp_path / "measurements.parquet"))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    feed = st.file_stream(spark, str(tmp_path), st.FEED_SCHEMA, "measurements.parquet")
    st.ingest_measurements(feed, table, checkpoint)
    extra = spark.createDataFrame([("", "n1", "kvm", "cpu", 5, Decimal("1.500"))], "suite string, node string, platform string, metric string, time long, value decimal(18,3)")
    append_measurements(extra, table)
    st.ingest_measurements(feed, table, checkpoint)
    stored = [tuple(r) for r in read_measurement_table(spark, table).collect()]
    assert ("", "n1", "kvm", "cpu", 5, Decimal("1.500")) in stored
    assert_same_rows([r for r in stored if r[1] != "n1" or r[0]], oracle(small_dir, jobs.INGEST_MEASUREMENTS_SQL))


def test_outages_do_not_depend_on_batches(spark, mid_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = deliver(os.path.join(mid_dir, "replies.parquet"), str(landing), "replies", "sent_at", 4)
    deployments = spark.read.parquet(os.path.join(mid_dir, "deployments.parquet"))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for path in staged:
        release(path)
        st.backend_outage_stream(st.file_stream(spark, str(landing), st.REPLY_SCHEMA), deployments, table, checkpoint)
    assert_same_rows(read_latest(spark, table).collect(), oracle(mid_dir, jobs.BACKEND_OUTAGES_SQL))


def test_outage_ends_when_the_backend_returns(spark):
    # Made-up replies: b2 answers once, then b1 alone 21 times, then b2 again.
    deployments = spark.createDataFrame([("d", 2)], "deployment string, backends int")
    backends = ["b2", *["b1"] * 21, "b2"]
    text = "Hello! You are 10.0.0.1 and requested / from 10.0.0.2 ({})"
    rows = [(i, "d", "f", text.format(b), datetime(2026, 1, 1, 0, 0, i)) for i, b in enumerate(backends)] + [(99, "d", "f", None, datetime(2026, 1, 1))]
    table = spark.createDataFrame(rows, st.REPLY_SCHEMA)
    last = spark.createDataFrame([], routes.LAST_REPLIES)
    ended, lasting, last = routes.outage_step(table.where("request_id < 22 OR request_id = 99"), last, deployments)
    assert ended.count() == 0 and [(r.backend, r.last_request, r.back, r.missed) for r in lasting.collect()] == [("b2", 0, None, 21)]
    ended, lasting, _ = routes.outage_step(table.where("request_id = 22"), last, deployments)
    assert lasting.count() == 0 and [(r.last_request, r.back, r.missed) for r in ended.collect()] == [(0, datetime(2026, 1, 1, 0, 0, 22), 21)]

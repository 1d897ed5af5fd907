"""Tables that are replaced whole: stops, repeated runs and writers that collide."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cirrus.plans import benchmarks, clustering
from cirrus.plans.towers import cells
from cirrus.sources import measurements, versions
from cirrus.streaming import jobs as st

from conftest import assert_same_rows

SAMPLES = "suite string, node string, platform string, metric string, time long, value decimal(18,3)"


def test_readers_keep_the_last_complete_version(spark, tmp_path):
    table = str(tmp_path)
    assert versions.latest(spark, table) is None
    with pytest.raises(FileNotFoundError):
        versions.read_latest(spark, table)
    versions.publish(spark.range(3), table, 0)
    # A write that stopped before it was published.
    spark.range(5).write.parquet(f"{table}/halfway/version=1")
    assert versions.read_latest(spark, table).count() == 3
    versions.publish(spark.range(4), table, 1, refuse_second=True)
    with pytest.raises(versions.VersionConflict):
        versions.publish(spark.range(9), table, 1, refuse_second=True)
    assert versions.read_latest(spark, table).count() == 4


def test_stopped_report_leaves_the_last_one(spark, tmp_path, monkeypatch):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))

    def deliver(text):
        spark.createDataFrame([(1, "p", 1, text)], st.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        st.word_count_stream(st.file_stream(spark, str(tmp_path), st.LINE_SCHEMA, "landing"), table, checkpoint)
        return {r.word: r.cnt for r in versions.read_latest(spark, table).collect()}

    deliver("a b a")
    assert run() == {"a": 2, "b": 1}
    deliver("b c")
    publish = versions.publish

    def stopped(rows, where, version):
        rows.write.parquet(f"{where}/partly/version={version}")
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(versions, "publish", stopped)
    with pytest.raises(Exception):
        run()
    assert {r.word: r.cnt for r in versions.read_latest(spark, table).collect()} == {"a": 2, "b": 1}
    monkeypatch.setattr(versions, "publish", publish)
    assert run() == {"a": 2, "b": 2, "c": 1}


def test_second_refresh_changes_nothing(spark, small_dir, tmp_path):
    tables = {name: str(tmp_path / name) for name in ("catalogue", "quarantine", "output")}
    records = cells(spark, small_dir)
    runs = []
    for _ in range(2):
        clustering.refresh_tower_clusters(spark, records, **tables)
        runs.append({name: versions.read_latest(spark, path).collect() for name, path in tables.items()})
    for name in tables:
        assert runs[0][name]
        assert_same_rows(runs[1][name], [tuple(r) for r in runs[0][name]])
    assert len(runs[0]["quarantine"]) == len(set(runs[0]["quarantine"]))


def test_recorded_rows_build_up_in_one_table(spark, tmp_path):
    table = str(tmp_path)
    rows = [("virt", "n", "kvm", "cpu", i, Decimal(i)) for i in range(3)] + [("", "n", "kvm", "cpu", 9, None)]
    for i in (2, 4):
        back = benchmarks.append_records(spark.createDataFrame(rows[:i], SAMPLES), table)
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows[:i])
    assert measurements.read_measurement_table(spark, table).count() == 6


def test_copies_that_arrive_days_apart_are_stored_once(spark, tmp_path):
    table = str(tmp_path)
    first = [("virt", "n", "kvm", "cpu", i, Decimal(i)) for i in range(5)]
    later = first[2:4] * 2 + [("virt", "n", "kvm", "cpu", 3, Decimal(7)), ("", "n", "kvm", "cpu", 3, Decimal(3))]
    for name, rows in (("a", first), ("b", later), ("b", later), ("c", later)):
        new = measurements.unstored_samples(spark.createDataFrame(rows, SAMPLES), table, name)
        measurements.store_batch(new, table, name)
    stored = [tuple(r) for r in measurements.read_measurement_table(spark, table).collect()]
    assert sorted(stored) == sorted({*first, *later})

"""Tower filters, seeds, checks and catalogue against SQL, plus small cases."""

from __future__ import annotations


import pytest

from cirrus.operators import towers as ops
from cirrus.plans import towers as jobs
from cirrus.sources.towers import TOWER_SCHEMA, read_cells

from conftest import assert_same_rows, oracle


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.read_cells, jobs.READ_CELLS_SQL),
        (jobs.filter_radio, jobs.FILTER_RADIO_SQL),
        (jobs.filter_networks, jobs.FILTER_NETWORKS_SQL),
        (jobs.select_points, jobs.SELECT_POINTS_SQL),
        (jobs.select_seeds, jobs.SELECT_SEEDS_SQL),
        (jobs.limit_seeds, jobs.LIMIT_SEEDS_SQL),
        (jobs.count_seeds, jobs.COUNT_SEEDS_SQL),
        (jobs.validate_towers, jobs.VALIDATE_TOWERS_SQL),
        (jobs.tower_density, jobs.TOWER_DENSITY_SQL),
    ],
)
def test_tower_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


def test_latest_towers_one_row_per_identity(spark, mid_dir):
    got = jobs.latest_towers(spark, mid_dir)
    ident = [(r.radio, r.mcc, r.net, r.area, r.cell, r.unit, r.updated) for r in got.collect()]
    assert_same_rows(ident, oracle(mid_dir, jobs.LATEST_TOWER_IDENTITY_SQL))


def test_catalogue_merge_equals_rebuild(spark, mid_dir, tmp_path):
    records = jobs.cells(spark, mid_dir)
    first, second = records.randomSplit([0.5, 0.5], seed=7)
    merged_dir = str(tmp_path / "merged")
    jobs.upsert_catalogue(spark, first, merged_dir)
    merged = jobs.upsert_catalogue(spark, second, merged_dir)
    rebuilt = jobs.upsert_catalogue(spark, records, str(tmp_path / "rebuilt"))
    assert merged.endswith("version=1")
    assert_same_rows(spark.read.parquet(merged).collect(), [tuple(r) for r in spark.read.parquet(rebuilt).collect()])


def test_catalogue_ignores_a_merge_that_stopped_halfway(spark, small_dir, tmp_path):
    records, catalogue = jobs.cells(spark, small_dir), str(tmp_path / "catalogue")
    before = spark.read.parquet(jobs.upsert_catalogue(spark, records, catalogue)).count()
    records.limit(3).write.parquet(f"{catalogue}/halfway/version=1")
    assert spark.read.parquet(jobs.upsert_catalogue(spark, records.limit(5), catalogue)).count() == before


def test_filter_networks_repeats_rows(spark):
    rows = [("GSM", 262, net, 1, net, 0, 1.0, 2.0, 1, 1, 1, 1, 1, 0) for net in (1, 2, 3)]
    df = spark.createDataFrame(rows, TOWER_SCHEMA)
    got = sorted(r.net for r in ops.filter_networks(df, [1, 1, 2]).collect())
    assert got == [1, 1, 2]
    assert ops.filter_networks(df, None).count() == 3


def test_read_cells_csv_header_and_failfast(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal\n"
                    "GSM,262,1,10,100,0,13.5,52.5,1000,3,1,1500000000,1500000001,0\n"
                    "LTE,262,2,10,101,,13.6,52.4,,3,1,1500000000,1500000001,\n")
    df = read_cells(spark, str(good))
    rows = df.collect()
    assert [r.radio for r in rows] == ["GSM", "LTE"] and rows[1].unit is None
    bad = tmp_path / "bad.csv"
    bad.write_text("radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal\n"
                   "GSM,not-a-number,1,10,100,0,13.5,52.5,1000,3,1,1500000000,1500000001,0\n")
    with pytest.raises(Exception):
        read_cells(spark, str(bad)).collect()


def test_validate_towers_reasons_in_order(spark):
    rows = [
        ("GSM", None, 52.0), ("GSM", 0.0, 0.0), ("GSM", 181.0, 52.0), ("GSM", 13.0, -91.0),
        (" GSM", 13.0, 52.0), ("gsm", 13.0, 52.0), ("NR", 13.0, 52.0), ("lte", None, None), ("LTE", float("nan"), 1.0),
    ]
    df = spark.createDataFrame(
        [(r, 262, 1, 1, i, 0, lon, lat, 1, 1, 1, 1, 1, 0) for i, (r, lon, lat) in enumerate(rows)], TOWER_SCHEMA
    )
    accepted, rejected = ops.validate_towers(df)
    reasons = {r.cell: r.reason for r in rejected.collect()}
    assert reasons == {
        0: "null_position", 1: "zero_position", 2: "out_of_range", 3: "out_of_range",
        4: "unknown_radio", 5: "unknown_radio", 7: "null_position", 8: "out_of_range",
    }
    assert [r.cell for r in accepted.collect()] == [6]

"""Plan properties: no row-at-a-time Python, pushdown to the scan, and results independent of partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from cirrus.operators import clustering as km
from cirrus.operators import towers as tw
from cirrus.operators.nearest import Centroids
from cirrus.plans import benchmarks, routes, series, text, towers

from conftest import assert_same_rows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [text.word_count_by_path, text.top_words, towers.tower_density, benchmarks.cpu_kflops,
     benchmarks.random_read_rate, series.series_summary, series.find_dips, routes.replica_coverage],
)
def test_no_row_at_a_time_python(spark, small_dir, job):
    assert "BatchEvalPython" not in plan_text(job(spark, small_dir))


def test_nearest_search_does_not_shuffle_points(spark, small_dir):
    records = towers.cells(spark, small_dir)
    labelled = km.assign_nearest(tw.select_points(records), Centroids.collect(tw.select_seeds(records)))
    plan = plan_text(labelled)
    assert "MapInPandas" in plan and "Exchange" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(towers.select_points(spark, small_dir))
    assert "PushedFilters: [In(radio, [GSM,UMTS]), IsNotNull(lon), IsNotNull(lat)]" in plan
    assert "ReadSchema: struct<radio:string,lon:double,lat:double>" in plan


@pytest.mark.parametrize("job", [text.word_count_by_path, series.series_summary, routes.route_matrix, towers.latest_towers])
def test_results_do_not_depend_on_partitioning(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = job(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, [tuple(r) for r in many], digits=9)


@pytest.mark.parametrize(
    "job,partial",
    [
        (text.word_count_by_path, "partial_count"),
        (lambda spark, d: tw.latest_towers(towers.cells(spark, d)), "partial_max"),
        (towers.tower_density, "partial_count"),
        (benchmarks.cpu_kflops, "partial_max_by"),
        (routes.route_matrix, "partial_count"),
    ],
)
def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir, job, partial):
    # A hot word, area, run or deployment is reduced inside each task before any exchange.
    assert partial in plan_text(job(spark, small_dir))

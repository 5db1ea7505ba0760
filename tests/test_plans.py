"""Plan shapes that matter at scale: pruning, pushdown, no Python in SQL-expressible jobs, no
window over a whole series of raw rows, partial top-k, and the finiteness gate."""

from __future__ import annotations

import pytest

from loadlens.plans import history, naive, quality, series

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_prunes_the_excluded_column(spark, sf001):
    plan = physical(series.read_series(spark, sf001))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "global_intensity" not in read_schema and "active_power" in read_schema


def test_filters_reach_the_scan(spark, sf001):
    plan = physical(history.list_runs(spark, sf001))
    assert "PushedFilters: [IsNotNull(lifecycle_stage), EqualTo(lifecycle_stage,active)" in plan


@pytest.mark.parametrize("job", [series.prepare_series, naive.naive_forecast_scores,
                                 history.latest_metrics, quality.meter_coverage, quality.reading_quality_report])
def test_sql_expressible_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_raw_row_window_spans_a_whole_meter(spark, sf001):
    plan = optimized(series.interpolate_linear(spark, sf001))
    for line in plan.splitlines():
        if line.strip().startswith("Window") and "row_number()" in line:
            assert "hour" in line.split("windowspecdefinition(")[1].split(",")[1], line


def test_top_k_per_experiment_is_limited_before_the_shuffle(spark, sf001):
    plan = physical(history.recent_runs(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_strict_finiteness_check_raises_two_messages(spark, sf01):
    with pytest.raises(naive.NonFiniteInputError) as err:
        naive.check_finite_strict(spark, sf01)
    assert "features" in str(err.value) and "labels" in str(err.value)


def test_approximate_reports_stay_within_their_bounds(spark, sf01):
    from pyspark.sql import functions as F
    from pyspark.sql import Window

    from loadlens.functions.columns import is_finite
    from loadlens.operators import timeseries as ts
    from loadlens.sources.tables import read_table

    readings = read_table(spark, sf01, "readings")
    exact = {r["day"]: r["n"] for r in readings.groupBy(F.to_date("dt").alias("day")).agg(
        F.countDistinct("meter_id").alias("n")).collect()}
    for r in quality.approx_distinct_meters(spark, sf01).collect():
        assert abs(r["n_meters"] - exact[r["day"]]) <= max(1, 0.05 * exact[r["day"]])
    values = ts.clean_readings(readings, ["meter_id"], measures=["active_power"]).filter(is_finite("active_power"))
    ranked = values.select("meter_id", "active_power", F.rank().over(Window.partitionBy("meter_id").orderBy("active_power")).alias("lo"),
                           F.count(F.lit(1)).over(Window.partitionBy("meter_id", "active_power")).alias("ties"))
    ranges = {}
    for r in ranked.collect():
        ranges.setdefault(r["meter_id"], {})[r["active_power"]] = (r["lo"], r["lo"] + r["ties"] - 1)
    for r in quality.approx_reading_quantiles(spark, sf01).collect():
        n = r["n"]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo, hi = ranges[r["meter_id"]][v]
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_read_series_uses_the_declared_schema(spark, sf001):
    from loadlens.sources.tables import READINGS

    df = series.read_series(spark, sf001)
    want = [(f.name, f.dataType.simpleString()) for f in READINGS.fields if f.name != "global_intensity"]
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == want
    assert dict(want)["dt"] == "timestamp_ntz"

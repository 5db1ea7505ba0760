"""Time-series operators against pandas on small series built here, odd rows included."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadlens.operators import timeseries as ts
from loadlens.functions.columns import hour_floor

START = datetime(2026, 1, 1, 0, 0, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, dt timestamp_ntz, v double")


def pandas_interpolate(values):
    s = pd.Series(values, dtype="float64")
    out = s.interpolate(method="linear", limit=10)
    return [None if (x is None or (isinstance(x, float) and math.isnan(x))) else float(x) for x in out]


def spark_interpolate(spark, meters):
    rows = []
    for meter, (times, values) in meters.items():
        rows += [(meter, t, v) for t, v in zip(times, values)]
    df = frame(spark, rows).withColumn("hour", hour_floor("dt"))
    out = ts.interpolate_linear(df, ["meter_id"], "dt", ["v"], limit=10, chunk="hour")
    got = {}
    for r in out.orderBy("meter_id", "dt").collect():
        got.setdefault(r["meter_id"], []).append(r["v"])
    return got


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_gaps_limits_and_chunk_borders(spark):
    # Readings 25 minutes apart, so gaps cross several hour chunks.
    times = [START + timedelta(minutes=25 * i) for i in range(60)]
    values = [float(i) for i in range(60)]
    for i in list(range(0, 3)) + list(range(10, 14)) + list(range(20, 35)) + list(range(50, 60)):
        values[i] = None
    got = spark_interpolate(spark, {"m": (times, values)})["m"]
    want = pandas_interpolate(values)
    assert all(close(a, b) for a, b in zip(got, want)), list(zip(got, want))


def test_infinities_count_as_values_and_nan_results_are_null(spark):
    times = [START + timedelta(minutes=7 * i) for i in range(8)]
    values = [1.0, None, float("inf"), None, None, 4.0, float("-inf"), None]
    got = spark_interpolate(spark, {"m": (times, values)})["m"]
    assert got[0] == 1.0 and got[2] == float("inf")
    assert got[1] == float("inf")  # 1 + (inf - 1) / 2
    assert got[3] is None and got[4] is None  # inf + (4 - inf) * k is NaN, hence missing
    assert got[7] == float("-inf")  # trailing gap carries the last value


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=40))
def test_matches_pandas_on_random_series(spark, values, minutes):
    times = [START + timedelta(minutes=minutes * i, seconds=i % 7) for i in range(len(values))]
    got = spark_interpolate(spark, {"a": (times, values), "b": (times[:3], values[:3])})
    assert all(close(x, y) for x, y in zip(got["a"], pandas_interpolate(values)))
    assert all(close(x, y) for x, y in zip(got["b"], pandas_interpolate(values[:3])))


def test_hourly_grid_and_framing_match_pandas(spark):
    rng = np.random.default_rng(3)
    times = [START + timedelta(minutes=13 * i) for i in range(120)]
    times = [t for t in times if not (START + timedelta(hours=5) <= t < START + timedelta(hours=7))]
    vals = rng.normal(size=len(times))
    vals[::9] = np.nan
    df = spark.createDataFrame([("m", t, None if np.isnan(v) else float(v)) for t, v in zip(times, vals)],
                               "meter_id string, dt timestamp_ntz, v double").withColumn("hour", hour_floor("dt"))
    hourly = ts.resample_mean(df, ["meter_id"], ["v"])
    grid = ts.dense_hourly_grid(hourly, ["meter_id"], ["v"]).orderBy("hour").toPandas()
    want = pd.Series(vals, index=pd.DatetimeIndex(times)).resample("h").mean()
    assert len(grid) == len(want)
    for g, w in zip(grid["v"], want):
        assert (pd.isna(g) and pd.isna(w)) or abs(g - w) < 1e-12
    framed = ts.frame_supervised(hourly, ["meter_id"], ["v"], 1, 1, dropnan=True).orderBy("hour").toPandas()
    ref = pd.concat([want.shift(1), want], axis=1).dropna()
    assert len(framed) == len(ref)
    assert np.allclose(framed["v_t_minus_1"], ref.iloc[:, 0]) and np.allclose(framed["v_t"], ref.iloc[:, 1])


def test_chronological_split_counts(spark):
    rows = [("m", START + timedelta(hours=i)) for i in range(11)] + [("n", START)]
    df = spark.createDataFrame(rows, "meter_id string, hour timestamp_ntz")
    out = ts.chronological_split(df, ["meter_id"]).orderBy("meter_id", "hour").collect()
    m = [r["split"] for r in out if r["meter_id"] == "m"]
    assert m == ["train"] * 7 + ["test"] * 4  # 10 r > 7 n with n = 11
    assert [r["split"] for r in out if r["meter_id"] == "n"] == ["test"]


def test_exclude_columns_is_exact(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, Global_Intensity int, global_intensity int")
    assert ts.exclude_columns(df, "global_intensity").columns == ["a", "Global_Intensity"]
    assert ts.exclude_columns(df, "nope").columns == df.columns


@pytest.mark.parametrize("minute", [0, 59])
def test_hour_floor_is_zone_free(spark, minute):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        t = datetime(2026, 3, 1, 10, minute, 30)
        got = spark.createDataFrame([(t,)], "dt timestamp_ntz").select(hour_floor("dt").alias("h")).first()["h"]
        assert got == datetime(2026, 3, 1, 10, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hourly_means_leave_missing_readings_out(spark, tmp_path):
    from datetime import datetime

    from loadlens.plans import series
    from loadlens.sources.tables import SCHEMAS

    def reading(minute, power):
        at = datetime(2026, 1, 1, minute // 60, minute % 60)
        values = {"meter_id": "m", "dt": at, "received_at": at, "active_power": power}
        return tuple(values.get(name, 1.0) for name in SCHEMAS["readings"].fieldNames())

    rows = [reading(0, 1.0), reading(10, None), reading(20, None), reading(30, 4.0), reading(40, 7.0), reading(130, 5.0)]
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(str(tmp_path / "readings.parquet"))
    means = {r["hour"].hour: r["var1"] for r in series.resample_mean(spark, str(tmp_path)).collect()}
    assert means == {0: 4.0, 1: None, 2: 5.0}  # filling the gap would give 3.4
    assert [r["hour"].hour for r in series.drop_incomplete(spark, str(tmp_path)).collect()] == [0, 2]

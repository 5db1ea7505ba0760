"""Forecasts of the next hours: the split, the last day's features, and scores of stored forecasters."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from loadlens.plans import horizons, series

START = datetime(2026, 1, 1)


def _hourly(spark, hours, missing=()):
    """A made-up load with a daily rhythm; the other variables are constant."""
    rows = [("m", START + timedelta(hours=h), *[None if h in missing else float(v) for v in (np.sin(h / 24 * 2 * np.pi) + 2, 1, 2, 3, 4, 5)])
            for h in range(hours)]
    return spark.createDataFrame(rows, "meter_id string, hour timestamp_ntz, " + ", ".join(f"{v} double" for v in series.VARS))


def test_rows_of_all_horizons(spark):
    rows = horizons.horizon_rows(_hourly(spark, 79)).toPandas()
    assert len(rows) == 50 * 6  # 24 hours before and 5 after are needed
    assert rows.groupby("split")["hour"].nunique().to_dict() == {"train": 30, "validation": 10, "test": 10}
    load = {START + timedelta(hours=h): np.sin(h / 24 * 2 * np.pi) + 2 for h in range(79)}
    for r in rows.itertuples():
        assert r.label == pytest.approx(load[r.hour + timedelta(hours=r.horizon - 1)])
        assert r.var1_t_minus_24 == pytest.approx(load[r.hour - timedelta(hours=24)])


def test_last_day(spark):
    row = horizons.last_days(_hourly(spark, 50, missing={40})).first()
    assert row["hour"] == START + timedelta(hours=49) and row["var6_t_minus_24"] == 5.0
    assert row["var1_t_minus_1"] == pytest.approx(np.sin(49 / 24 * 2 * np.pi) + 2)
    assert row["var1_t_minus_10"] is None and row["var1_t_minus_11"] is not None


def test_next_hours_are_forecast(spark, monkeypatch):
    monkeypatch.setattr(horizons, "hourly_means", lambda *_: _hourly(spark, 500))
    out = {r["horizon"]: r for r in horizons.forecast_next_hours(spark, "").collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    for horizon, r in out.items():
        hour = 499 + horizon
        assert r["hour"] == START + timedelta(hours=hour) and (r["n_train"], r["n_test"]) == (282, 95)
        assert r["prediction"] == pytest.approx(np.sin(hour / 24 * 2 * np.pi) + 2, abs=0.5)
    assert out[6]["rmse"] < out[6]["naive_rmse"]


def test_lagged_rows_are_not_stored(spark, monkeypatch):
    """Each hour's means occur in some 30 lagged rows per horizon, so only the means themselves are stored."""
    stored, write = {}, horizons.write_snapshot
    monkeypatch.setattr(horizons, "write_snapshot", lambda s, df, kind: stored.setdefault(kind, write(s, df, kind)))
    monkeypatch.setattr(horizons, "hourly_means", lambda *_: _hourly(spark, 79))
    assert horizons.forecast_next_hours(spark, "").count() == 6
    assert sum(df.count() for df in stored.values()) == 79 + 6

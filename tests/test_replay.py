"""Weekly retraining replayed: its order, its limits, and scores that follow from the stored forecasters."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from loadlens.operators.replay import replay_weeks


def test_weeks_without_enough_history_and_degraded_weeks(spark):
    sunday = datetime(2026, 1, 4, 23)
    # A made-up load: one hour in the first week, then 1.0 for two weeks, then 5.0 with a level that stays.
    hours = [sunday + timedelta(hours=h) for h in range(1 + 4 * 168)]
    rows = [("m", hour, 1.0 if at <= 336 else 5.0, 1.0 if at <= 336 else 5.0) for at, hour in enumerate(hours)]
    rows.append(("single", sunday, 1.0, 1.0))
    made = spark.createDataFrame(rows, "meter_id string, hour timestamp_ntz, lag double, load double")
    out = sorted(replay_weeks(made, ["lag"], "load").collect(), key=lambda r: r["week"])
    assert [(r["meter_id"], str(r["week"]), r["n"]) for r in out] == [
        ("m", "2026-01-12", 168), ("m", "2026-01-19", 168), ("m", "2026-01-26", 168)]
    assert [f["forecaster"] for f in out[0]["fits"]][0] == 0 and out[0]["base_rmse"] == 0.5
    assert out[1]["flagged"] and out[1]["rmse"] > 1
    assert out[2]["forecaster"] == out[1]["fits"][-1]["forecaster"] and out[2]["rmse"] < out[1]["rmse"]
    assert replay_weeks(made.limit(0), ["lag"], "load").count() == 0

"""Replay of weekly checks: each meter's forecaster meets one new week after the other and is refit when it fails.

A refit learns from all weeks before it and sets the limits for those after it, so a meter is replayed in order
by one task, which needs that meter's hourly rows only. Meters are replayed side by side.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.operators import forecaster as fc
from loadlens.operators.regression import DEFAULT_BASELINE, DEFAULT_TOLERANCE
from loadlens.session import ship_package

SCORES = ["rmse", "r2", "mae"]
_SCORE_FIELDS = ", ".join(f"{name} double" for name in SCORES)
REPLAY_SCHEMA = (f"meter_id string, week date, n long, {_SCORE_FIELDS}, "
                 + ", ".join(f"base_{name} double" for name in SCORES)
                 + f", flagged boolean, forecaster int, fits array<struct<forecaster int, {_SCORE_FIELDS}, "
                   "n_features int, weights array<double>>>")


def score(actual: np.ndarray, predicted: np.ndarray) -> dict[str, float | None]:
    """RMSE, R2 and MAE by the rules of ``regression_scores``; None where a score is undefined."""
    error = actual - predicted
    if not len(error):
        return dict.fromkeys(SCORES)
    rest = float(error @ error)
    spread = float(np.var(actual)) * len(actual) if np.ptp(actual) else 0.0
    r2 = None if len(error) < 2 else 1.0 - rest / spread if spread else float(rest == 0)
    return {"rmse": math.sqrt(rest / len(error)), "r2": r2, "mae": float(np.abs(error).mean())}


def degraded(scores: dict[str, float | None], base: dict[str, float]) -> bool:
    """Whether any score is worse than its baseline by more than the tolerance; a missing one is not."""
    return any(value is not None and (value < base[name] - DEFAULT_TOLERANCE[name] if name == "r2"
                                      else value > base[name] + DEFAULT_TOLERANCE[name])
               for name, value in scores.items())


def _replay_meter(features: list[str], label: str):
    def replay(key, rows):
        rows = rows.sort_values("hour")
        x, y = rows[features].to_numpy(np.float64), rows[label].to_numpy(np.float64)

        def fit(number: int, until: int):
            """Forecaster ``number`` from the first ``until`` rows: the earlier 70 % train, the rest test."""
            cut = 7 * until // 10
            weights = fc.train(x[:cut], y[:cut], x[cut:until], y[cut:until], fc.meter_seed(key[0], number))[0]
            own = score(y[cut:until], fc.forward(x[cut:until], weights))
            return weights, own, {"forecaster": number, **own, "n_features": len(features), "weights": fc.flatten(weights)}

        base, number, weights, out, end = dict(DEFAULT_BASELINE), 0, None, [], 0
        for week, size in rows.groupby("week").size().items():
            start, end = end, end + size
            if start < 2:
                continue
            made = []
            if weights is None:
                weights, _, stored = fit(number, start)
                made.append(stored)
            scores = score(y[start:end], fc.forward(x[start:end], weights))
            flagged = degraded(scores, base)
            out.append({"meter_id": key[0], "week": week, "n": size, **scores,
                        **{f"base_{name}": value for name, value in base.items()},
                        "flagged": flagged, "forecaster": number, "fits": made})
            if flagged:
                number += 1
                weights, own, stored = fit(number, end)
                made.append(stored)
                base |= {name: value for name, value in own.items() if value is not None}
        return pd.DataFrame(out, columns=["meter_id", "week", "n", *SCORES, *[f"base_{name}" for name in SCORES],
                                          "flagged", "forecaster", "fits"])
    return replay


def replay_weeks(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """One row per meter and replayed week: its scores, the baselines in force and the forecasters fit.

    ``rows`` holds meter_id, hour, the features and the label, all finite. Weeks are named by their Monday;
    those with fewer than two earlier rows only add to what the first fit learns from. ``forecaster`` numbers
    the one that was scored. ``fits`` holds those that the week brought, with their scores on their own test
    rows: the first one before the first replayed week, and the refit after a week that was flagged.
    """
    spark = rows.sparkSession
    ship_package(spark)
    weekly = rows.select("meter_id", "hour", F.to_date(F.date_trunc("week", "hour")).alias("week"), *features, label)
    return (weekly.repartition(fc.training_partitions(spark), "meter_id").groupBy("meter_id")
            .applyInPandas(_replay_meter(features, label), REPLAY_SCHEMA))

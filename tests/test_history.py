"""Run-history operators on small tracking tables built here (names and ids are made up)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.functions.columns import parse_run_version
from loadlens.operators import history as hist
from loadlens.operators import quality as q
from loadlens.sources.tables import EXPERIMENTS, RUNS, RUN_TAGS

BASE = "Random Forest Classifier"


@pytest.mark.parametrize("name,version", [
    (f"{BASE} v3", 3), (f"{BASE} v007", 7), (f"{BASE} v-2", -2), (f"{BASE} v+4", 4),
    (f"{BASE} v3b", None), (f"{BASE} v1 v7", 7), (f"{BASE} Extra v9", 9), (f"{BASE} v" + "9" * 25, None),
    (f"random forest classifier v2", None), (f" {BASE} v2", None), (BASE, None), (None, None),
    (f"{BASE} v9223372036854775807", 9223372036854775807), (f"{BASE} v", None),
])
def test_parse_run_version(spark, name, version):
    df = spark.createDataFrame([(name,)], "run_name string")
    assert df.select(parse_run_version("run_name", BASE).alias("v")).first()["v"] == version


def run(rid, exp, start, stage="active", name=None):
    return (rid, exp, name, None, "u", 3, 4, stage, "s3://x", start, start + 5)


def test_next_run_version_limits_before_filtering(spark):
    runs = [run(f"r{i:03d}", "1", 1000 + i) for i in range(105)]
    tags = [("run", f"r{i:03d}", "sys.runName", f"{BASE} v{i}") for i in range(105)]
    tags[104] = ("run", "r104", "sys.runName", "something else")
    runs.append(run("old", "1", 1, name=None))
    tags.append(("run", "old", "sys.runName", f"{BASE} v999"))  # too old to count
    runs.append(run("gone", "1", 5000, stage="deleted"))
    tags.append(("run", "gone", "sys.runName", f"{BASE} v5000"))
    exps = [("1", "e", None, "active", 0, 0), ("2", "f", None, "active", 0, 0)]
    out = {r["experiment_id"]: r for r in hist.next_run_version(
        spark.createDataFrame(exps, EXPERIMENTS), spark.createDataFrame(runs, RUNS),
        spark.createDataFrame(tags, RUN_TAGS), BASE).collect()}
    assert out["1"]["next_version"] == 104 and out["1"]["next_run_name"] == f"{BASE} v104"
    assert out["2"]["next_version"] == 1


def test_recent_runs_ties_and_limit(spark):
    runs = [run(f"r{i}", "1", 10) for i in range(5)] + [run("x", "2", 1)]
    out = hist.recent_runs(spark.createDataFrame(runs, RUNS), k=3).orderBy("experiment_id", "rank").collect()
    assert [(r["experiment_id"], r["run_id"], r["rank"]) for r in out] == [
        ("1", "r0", 1), ("1", "r1", 2), ("1", "r2", 3), ("2", "x", 1)]


def test_early_stopping_rules(spark):
    curve = [0.9, 0.8, float("nan"), 0.85] + [0.81] * 10 + [0.1]
    rows = [("r", i, v) for i, v in enumerate(curve)] + [("flat", 0, 1.0), ("flat", 1, 1.0)]
    out = {r["run_id"]: r for r in hist.early_stopping(spark.createDataFrame(rows, "run_id string, step long, value double"), 10).collect()}
    # The last improvement comes after the patience stop: best is the last improving step overall.
    assert out["r"]["best_epoch"] == 14 and out["r"]["best_val_loss"] == 0.1
    assert out["r"]["stopped_epoch"] == 11 and out["r"]["epochs_logged"] == len(curve)
    assert out["flat"]["best_epoch"] == 0 and out["flat"]["stopped_epoch"] is None


def test_longest_null_run_crosses_chunks(spark):
    # Made-up readings: values by row; NULL runs cross hour chunks and all-NULL hours.
    pattern = [1.0, None, None, 1.0, None, None, None, None, None, 1.0, 1.0, None]
    hours = [0, 0, 1, 1, 1, 2, 3, 3, 5, 5, 6, 6]
    rows = [("m", i, h, v) for i, (h, v) in enumerate(zip(hours, pattern))] + [("n", 0, 0, 1.0)]
    df = spark.createDataFrame(rows, "meter_id string, dt long, hour long, v double")
    got = {r["meter_id"]: r["longest_missing_run"] for r in q.longest_null_run(df, ["meter_id"], "dt", "v").collect()}
    assert got == {"m": 5, "n": 0}


def test_transition_stages_rejects_unknown_versions(spark):
    versions = spark.createDataFrame([("a", 1, "Production"), ("a", 2, "None"), ("b", 1, "Staging")],
                                     "name string, version long, current_stage string")
    requests = spark.createDataFrame([("a", 2, "Production"), ("a", 0, "Staging"), ("c", 1, "Archived")],
                                     "name string, version long, stage string")
    after, rejected = hist.transition_stages(versions, requests)
    assert sorted(tuple(r) for r in after.collect()) == [("a", 1, "Production"), ("a", 2, "Production"), ("b", 1, "Staging")]
    assert rejected.count() == 2


def test_latest_metrics_orders_nan_highest(spark):
    rows = [("run", "r", "k", 1.0, 5, 1), ("run", "r", "k", float("nan"), 5, 1), ("run", "r", "k", 9.0, 4, 9)]
    df = spark.createDataFrame(rows, "owner_type string, owner_id string, key string, value double, timestamp long, step long")
    got = hist.latest_metrics(df).first()
    assert got["step"] == 9 and got["value"] == 9.0
    tie = hist.latest_metrics(df.filter(F.col("step") == 1)).first()
    assert tie["value"] != tie["value"]


def test_ensure_experiments_is_idempotent(spark):
    # Made-up experiments: near spellings must not match, deleted ones still count as existing.
    exps = spark.createDataFrame([("0", "Default", None, "active", 0, 0), ("7", "Trials", None, "deleted", 0, 0),
                                  ("x", "Trials ", None, "active", 0, 0)], EXPERIMENTS)
    names = spark.createDataFrame([("Trials",), ("trials",), ("New",), ("New",)], "name string")
    result, created = hist.ensure_experiments(exps, names, 123)
    got = {r["name"]: r for r in result.collect()}
    assert got["Trials"]["experiment_id"] == "7" and not got["Trials"]["created"]
    assert got["trials"]["created"] and got["New"]["created"]
    new_ids = {got["trials"]["experiment_id"], got["New"]["experiment_id"]}
    assert len(new_ids) == 2 and not new_ids & {"0", "7", "x"}
    again, created_again = hist.ensure_experiments(exps.unionByName(created), names, 456)
    assert created_again.count() == 0
    assert {r["name"]: r["experiment_id"] for r in again.collect()} == {k: v["experiment_id"] for k, v in got.items()}


@pytest.mark.parametrize("range_steps", [1, 7, 64, 4096])
def test_early_stopping_over_step_ranges(spark, range_steps):
    rng = np.random.default_rng(4)
    curves = {"noise": rng.normal(size=200), "falling": -np.arange(90.0), "rising": np.arange(40.0), "flat": np.ones(10),
              "short": np.ones(11), "gaps": np.where(rng.random(120) < 0.5, np.nan, rng.normal(size=120)), "nan": np.full(30, np.nan)}
    steps = {run: np.sort(rng.choice(1000, len(values), replace=False)) - 50 for run, values in curves.items()}
    rows = [(run, int(step), float(value)) for run in curves for step, value in zip(steps[run], curves[run])]
    got = hist.early_stopping(spark.createDataFrame(rows, "run_id string, step long, value double"), 10, range_steps).collect()
    for r in got:
        best, waited, stopped = None, 0, None
        for step, value in zip(steps[r["run_id"]], curves[r["run_id"]]):
            better = not np.isnan(value) and (best is None or value < best[1])
            best, waited = ((step, value), 0) if better else (best, waited + 1)
            if waited == 10 and stopped is None:
                stopped = step
        assert (r["best_epoch"], r["best_val_loss"]) == (best or (None, None)) and r["stopped_epoch"] == stopped
        assert r["epochs_logged"] == len(curves[r["run_id"]])
    assert len(got) == len(curves)

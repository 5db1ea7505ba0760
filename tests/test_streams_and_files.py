"""Streaming jobs across a stop and restart, and file-store loaders on trees written here."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta, timezone
from loadlens.sources import store_files
from loadlens.sources.tables import READINGS, RUN_METRICS
from loadlens.streaming import feeds

T0 = datetime(2026, 1, 1, 0, 0, 0)


def reading(meter, minute, received_min, power, voltage=240.0):
    return (meter, T0 + timedelta(minutes=minute), datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=received_min),
            power, 0.1, voltage, 1.0, 0.0, 1.0, 2.0)


def deliver(spark, rows, folder, name):
    spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_ingest_survives_restart_and_applies_corrections(spark, tmp_path):
    feed = str(tmp_path / "feed")
    root = str(tmp_path / "out")
    first = [reading("m", 0, 1, 1.0), reading("m", 0, 1, 1.0),  # exact repeat
             reading("m", 1, 2, float("nan")), reading("m", 2, 3, float("inf"))]  # NaN kept as NULL, inf quarantined
    deliver(spark, first, feed, "a")
    feeds.ingest_readings(spark, os.path.join(feed, "*"), root)
    second = [reading("m", 0, 90, 5.0),  # correction arriving later
              reading("m", 1, 95, float("-inf")),  # invalid correction never replaces the valid row
              reading("n", 3, 4000, 2.0)]  # very late row is kept
    deliver(spark, second, feed, "b")
    feeds.ingest_readings(spark, os.path.join(feed, "*"), root)
    feeds.ingest_readings(spark, os.path.join(feed, "*"), root)  # nothing new: no change
    clean = {(r["meter_id"], r["dt"]): r for r in feeds.clean_table(spark, root).collect()}
    assert len(clean) == 3
    assert clean[("m", T0)]["active_power"] == 5.0
    assert clean[("m", T0 + timedelta(minutes=1))]["active_power"] is None
    assert ("m", T0 + timedelta(minutes=2)) not in clean
    assert feeds.quarantine_table(spark, root).count() == 2


def test_hourly_means_follow_corrections(spark, tmp_path):
    feed = str(tmp_path / "feed")
    root = str(tmp_path / "out")
    deliver(spark, [reading("m", 0, 1, 1.0), reading("m", 30, 31, 3.0), reading("m", 61, 62, 4.0)], feed, "a")
    feeds.hourly_means_stream(spark, os.path.join(feed, "*"), root)
    deliver(spark, [reading("m", 30, 200, 7.0), reading("m", 45, 210, float("nan"))], feed, "b")
    feeds.hourly_means_stream(spark, os.path.join(feed, "*"), root)
    got = {r["hour"]: r for r in feeds.hourly_means_table(spark, root).collect()}
    assert got[T0]["n_readings"] == 3 and got[T0]["var1"] == 4.0  # (1 + 7) / 2, the NaN is missing
    assert got[T0 + timedelta(hours=1)]["var1"] == 4.0


def test_hourly_means_shuffle_the_readings_once(spark):
    versions = spark.createDataFrame([reading("m", 0, 1, 1.0), reading("m", 0, 5, 3.0), reading("m", 61, 62, 4.0)], READINGS)
    touched = spark.createDataFrame([("m", T0)], "meter_id string, hour timestamp_ntz")
    means = feeds.touched_means(versions, touched.hint("merge"))
    plan = means._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for the readings, one for the hours
    assert [(r["hour"], r["n_readings"], r["var1"]) for r in means.collect()] == [(T0, 1, 3.0)]


def test_latest_metrics_stream(spark, tmp_path):
    feed = str(tmp_path / "feed")
    root = str(tmp_path / "out")
    rows1 = [("run", "r", "r", "loss", 1.0, 10, 0, None, None), ("run", "r", "r", "loss", 1.0, 10, 0, None, None)]
    rows2 = [("run", "r", "r", "loss", 0.5, 5, 1, None, None), ("run", "r", "r", "Loss", float("nan"), 1, 0, None, None)]
    spark.createDataFrame(rows1, RUN_METRICS).write.parquet(os.path.join(feed, "a"))
    feeds.latest_metrics_stream(spark, os.path.join(feed, "*"), root)
    spark.createDataFrame(rows2, RUN_METRICS).write.parquet(os.path.join(feed, "b"))
    feeds.latest_metrics_stream(spark, os.path.join(feed, "*"), root)
    got = {r["key"]: r for r in feeds.latest_metrics_table(spark, root).collect()}
    assert got["loss"]["value"] == 0.5 and got["loss"]["step"] == 1
    assert math.isnan(got["Loss"]["value"])


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_metric_logs_round_trip(spark, tmp_path):
    root = str(tmp_path)
    write(f"{root}/3/abc/metrics/accuracy", "1700 0.5 0\n1700 0.5 0\n1800 nan 1 train 1a2b3c4d\n")
    write(f"{root}/3/models/m-1/metrics/accuracy", "1900 inf 2 abc\n1950 -0.25 3 abc eval ffff0000\n")
    write(f"{root}/3/abc/metrics/_val loss", "1700 0.25 0 other\n")
    got = sorted(tuple(r) for r in store_files.ingest_metric_logs(spark, root).collect())
    assert len(got) == 6
    assert ("run", "abc", "other", "_val loss", 0.25, 1700, 0, None, None) in got
    model_rows = [r for r in got if r[0] == "model"]
    assert {(r[1], r[2], r[4], r[7]) for r in model_rows} == {("m-1", "abc", float("inf"), None), ("m-1", "abc", -0.25, "eval")}
    assert any(math.isnan(r[4]) and r[7] == "train" and r[8] == "1a2b3c4d" for r in got)


def test_one_value_files_keep_bytes(spark, tmp_path):
    root = str(tmp_path)
    values = {"notes": "  padded\nsecond line ", "label": "Grüße, 東京", "max_depth": "None", "empty": "",
              "_hidden": "1", ".dotted": "2", "with blank+plus%20": "3"}
    for k, v in values.items():
        write(f"{root}/0/abc/params/{k}", v)
    write(f"{root}/0/abc/tags/sys.user", "someone")
    write(f"{root}/0/models/abc/tags/stage", "draft")
    rows = store_files.ingest_params_tags(spark, root).collect()
    assert [r["owner_id"] for r in rows if r["owner_type"] == "model"] == ["abc"]
    assert len(rows) == len(values) + 2
    got = {(r["kind"], r["key"]): r["value"] for r in rows}
    assert got[("tag", "sys.user")] == "someone"
    for k, v in values.items():
        assert got[("param", k)] == v


def test_descriptors_load_into_tables(spark, tmp_path):
    root = str(tmp_path)
    run = "0123456789abcdef0123456789abcdef"
    write(f"{root}/5/meta.yaml", "experiment_id: \"5\"\nname: \" odd name\"\nartifact_location: \nlifecycle_stage: \"active\"\n"
                                 "creation_time: 1\nlast_update_time: 2\n")
    write(f"{root}/5/{run}/meta.yaml", f"run_id: \"{run}\"\nexperiment_id: \"5\"\nrun_name: {json.dumps('Ünïcode v1')}\n"
                                        "parent_run_id: \nuser_id: \"u\"\nstatus: 3\nsource_type: 4\nlifecycle_stage: \"active\"\n"
                                        "artifact_uri: \"s3://x/5\"\nstart_time: 10\nend_time: \n")
    write(f"{root}/0/datasets/d1/meta.yaml", "dataset_id: \"d1\"\nname: \"dataset\"\ndigest: \"abcd1234\"\nnum_rows: 3\n"
                                             "num_elements: 12\ncolumns: [{\"name\": \"a\", \"type\": \"double\", \"required\": true}]\n"
                                             "source: \"{}\"\nsource_type: \"code\"\n")
    tables = store_files.ingest_run_metadata(spark, root)
    runs = tables["runs"].collect()
    assert len(runs) == 1 and runs[0]["run_name"] == "Ünïcode v1" and runs[0]["end_time"] is None
    assert runs[0]["status"] == 3 and runs[0]["parent_run_id"] is None
    exp = tables["experiments"].collect()
    assert len(exp) == 1 and exp[0]["name"] == " odd name" and exp[0]["artifact_location"] is None
    ds = tables["run_datasets"].collect()[0]
    assert ds["columns"][0]["name"] == "a" and ds["columns"][0]["required"] is True


def test_artifact_listing_is_complete(spark, tmp_path):
    files = {"c.bin": "", "_x": "1", ".x": "12", "a/b/f.txt": "hello", "a/_b/c/d/e/val loss": "123"}
    for name, text in files.items():
        write(str(tmp_path / name), text)
    (tmp_path / "empty folder").mkdir()
    got = {r["path"]: r["size_bytes"] for r in store_files.list_artifacts(spark, str(tmp_path)).collect()}
    assert got == {f"file:{tmp_path}/{name}": len(text) for name, text in files.items()}


def test_compaction_keeps_reads_equal(spark, tmp_path):
    feed = str(tmp_path / "feed")
    root = str(tmp_path / "out")
    deliver(spark, [reading("m", 0, 1, 1.0), reading("m", 5, 2, 2.0)], feed, "a")
    feeds.ingest_readings(spark, os.path.join(feed, "*"), root)
    before = sorted(tuple(r) for r in feeds.clean_table(spark, root).collect())
    feeds.compact_clean_table(spark, root)
    assert sorted(tuple(r) for r in feeds.clean_table(spark, root).collect()) == before
    deliver(spark, [reading("m", 0, 50, 9.0)], feed, "b")
    feeds.ingest_readings(spark, os.path.join(feed, "*"), root)
    after = {r["dt"]: r["active_power"] for r in feeds.clean_table(spark, root).collect()}
    assert after == {T0: 9.0, T0 + timedelta(minutes=5): 2.0}


def test_descriptors_in_the_format_of_real_stores(spark, tmp_path):
    # Made up for the test, written as trackers write them: plain, quoted and folded text, nested tags.
    root = str(tmp_path)
    write(f"{root}/7/meta.yaml", "artifact_location: null\ncreation_time: 5\nexperiment_id: '7'\n"
                                 "last_update_time: 6\nlifecycle_stage: active\nname: 'it''s: a long name that goes\n"
                                 "  on, and has\n\n  two lines'\n")
    write(f"{root}/7/abc/meta.yaml", "artifact_uri: C:\\a b\nend_time: null\nexperiment_id: '7'\nlifecycle_stage: active\n"
                                     "run_id: abc\nrun_name: \"tab\\t \\xE9 \\\\x41 folded\\\n  \\ here\"\nstart_time: 10\n"
                                     "status: 3\ntags: []\nuser_id: 'null'\n")
    write(f"{root}/7/abc/inputs/5f/meta.yaml", "destination_id: d1\nsource_id: d1\ntags:\n  data.context: train\n")
    write(f"{root}/7/abc/outputs/m-1/meta.yaml", "destination_id: m-1\nstep: 4\ntags: {}\n")
    write(f"{root}/7/datasets/d1/meta.yaml", "digest: 5b5560cc\nname: dataset\nprofile: '{\"num_rows\": 3, \"num_elements\": 6}'\n"
                                             "schema: '{\"colspec\": [{\"type\": \"double\", \"name\": \"a (cm)\", \"required\":\n"
                                             "  true}]}'\nsource: '{}'\nsource_type: code\n")
    write(f"{root}/models/Clas sifier/meta.yaml", "aliases: {}\ncreation_timestamp: 8\ndescription: null\nname: Clas sifier\n")
    write(f"{root}/models/Clas sifier/version-2/meta.yaml", "creation_timestamp: 9\ncurrent_stage: None\nname: Clas sifier\nversion: 2\n")
    tables = store_files.ingest_run_metadata(spark, root)
    run = tables["runs"].first()
    assert (run["run_name"], run["user_id"], run["artifact_uri"]) == ("tab\t é \\x41 folded here", "null", "C:\\a b")
    assert tables["experiments"].first()["name"] == "it's: a long name that goes on, and has\ntwo lines"
    data = tables["run_datasets"].first()
    assert (data["num_rows"], data["columns"][0]["name"], data["columns"][0]["required"]) == (3, "a (cm)", True)
    assert tables["run_outputs"].first()["step"] == 4
    assert {tuple(r) for r in store_files.import_store(spark, root).drop("label").collect()} == {
        ("experiment", "7", None, 5), ("run", "abc", "7", 10), ("input", "d1", "abc", None), ("output", "m-1", "abc", None),
        ("dataset", "d1", None, None), ("registered_model", "Clas sifier", None, 8), ("version", "2", "Clas sifier", 9)}

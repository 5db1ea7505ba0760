"""Splits, digests, the forecaster's gradients and training laws, and the forest round trip."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from loadlens.plans import classifier


def test_training_scores_are_read_from_stored_predictions(spark, tmp_path):
    rows = [(i, i % 3, float(i % 3), 1.0 + i % 5, 0.5 * i, 2.0) for i in range(60)]
    samples = spark.createDataFrame(rows, "sample_id long, label int, blade_length_cm double, blade_width_cm double, "
                                          "stalk_length_cm double, stalk_width_cm double")
    samples.write.parquet(f"{tmp_path}/samples.parquet")
    report = classifier.training_report(spark, str(tmp_path))
    assert report.inputFiles() and all("/training_predictions/" in name for name in report.inputFiles())
    assert report.first()["training_score"] > 0.9

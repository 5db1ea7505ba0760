"""State that jobs carry from run to run: experiments, metric log, baselines and models."""

from __future__ import annotations

import json

import pytest
from loadlens.sources.model_descriptors import ingest_model_descriptors, nested_values
from loadlens.sources.store_files import BREAK, FOLD

SCORES = "meter_id string, rmse double, r2 double, mae double"


DESCRIPTOR = """artifact_path: s3://place/{model}
flavors:
  python_function:
    env:
      conda: conda.yaml
    loader_module: '{loader}'
  other:
    loader_module: wrong
model_id: {model}
model_size_bytes: 1234
prompts: null
run_id: '007'
signature:
  inputs: '[{{"type": "double", "name": "a
    long name", "required": true}}]'
  outputs: null
tags:
- first
- model_id: wrong
utc_time_created: '2026-01-02 03:04:05.678901'
"""


def test_nested_values_of_lists():
    text = "a:\n- x\n- b: 1\n  c: two\n    more\n\n    end\n-\n  - q\nd: {}\ne:\n  f:\n    - z\n"
    assert nested_values(text) == [("a.0", "x"), ("a.1.b", "1"), ("a.1.c", f"two{FOLD}more{BREAK}end"), ("a.2.0", "q"),
                                   ("d", "{}"), ("e.f.0", "z")]

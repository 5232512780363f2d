"""Tests that training workers retain freed memory for reuse, regardless of session config."""

import os
import platform
import subprocess
import sys
from pathlib import Path

PAGE_FAULT_SCRIPT = """
import resource
import numpy as np, pyarrow as pa
from tagloom.models import copies
from tagloom.models.model import Model, Shape
from tagloom.models.settings import ONE_WAY_TAGGER

shape = Shape(1, 1, 2, 2)
weights = {name: np.ones(size, np.float32) for name, size in shape.tensors().items()}
model = Model(shape, {"weight": weights}, {"word": pa.array(["<unk>"]), "tag": pa.array(["N"])})
row = {"shard": 0, "place": 0, "piece_no": 0, "batch_no": 0, "tokens": ["a"], "labels": ["N"]}
list(copies.train_on_sentences(ONE_WAY_TAGGER, model, iter([pa.RecordBatch.from_pylist([row])])))
for _ in range(3):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    activations = [np.ones(1 << 20, np.uint8) for _ in range(80)]
    del activations
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


def test_subsequent_batches_reuse_freed_memory():
    clean_env = {
        name: value
        for name, value in os.environ.items()
        if not name.startswith("MALLOC_")
    }
    command = [sys.executable, "-c", PAGE_FAULT_SCRIPT]
    repo_root = Path(__file__).parents[1]
    n_faults = int(
        subprocess.check_output(command, cwd=repo_root, env=clean_env, timeout=300)
    )
    assert n_faults < 1000 or platform.libc_ver()[0] != "glibc"

"""Test that an operator can be a session's first job when workers lack the package."""

import os
import subprocess
import sys
from pathlib import Path

import tagloom

PROGRAM = """
import sys

sys.path.insert(0, sys.argv[1])
from tagloom.llm import html_extraction, queries
from tagloom.runtime.session import build_session


def fit_extractor(spark, _):
    html_extraction.fit_content_model(spark.sql("SELECT '<p>text' AS html, 'text' AS main_text"))
    return spark.range(1)


for first in (queries.sentence_token_counts, fit_extractor, queries.simhash_groups):
    spark = build_session("local[1]", {"spark.sql.shuffle.partitions": "1"})
    assert first(spark, sys.argv[2]).collect()
    spark.stop()
"""


def test_operators_ship_package_to_workers_before_first_use(small_dir, tmp_path):
    import_root = Path(tagloom.__file__).parents[1]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        [sys.executable, "-c", PROGRAM, str(import_root), small_dir],
        cwd=tmp_path,
        env=environment | {"TMPDIR": str(tmp_path)},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]

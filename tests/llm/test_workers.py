"""Executors need no copy of this package: one operator of each kind runs where workers cannot import it."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

ROOT = str(Path(__file__).parents[2])
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # for this process only: workers start from the environment
import corpus_pipeline
from pyspark.sql import functions as F
from roadlens.llm import jobs
from roadlens.session import build_session

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(found=importlib.util.find_spec("roadlens") is not None)[["found"]]

spark = build_session("local[4]", "workers", **{"spark.sql.shuffle.partitions": "4"})
assert not spark.range(1).mapInPandas(importable, "found boolean").first()["found"]
for job in sys.argv[3:]:
    run = corpus_pipeline.run if job == "pipeline" else getattr(jobs, job)
    run(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    print("ran", job, flush=True)
"""
JOBS = [
    "pipeline", "license_notices", "document_languages", "repeated_passages", "benchmark_leaks", "document_grades", "token_totals",
]


def test_jobs_run_without_the_package_on_workers(sf_small, scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = Path(scratch, "jobs.py")
    script.write_text(SCRIPT)
    run = subprocess.run([sys.executable, str(script), ROOT, sf_small, *JOBS], cwd=scratch, env=env, capture_output=True, text=True)
    assert [line.split()[1] for line in run.stdout.splitlines() if line.startswith("ran ")] == JOBS, run.stderr[-3000:]

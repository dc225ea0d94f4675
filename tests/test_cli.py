"""The command line lists every job with its purpose and runs one job into a folder."""

import os
import tempfile

from fieldcast.__main__ import describe, main
from fieldcast.jobs import DEFAULT_JOB, JOBS


def test_every_job_has_a_purpose():
    assert DEFAULT_JOB in JOBS and len(JOBS) >= 79
    assert all(describe(fn) for fn in JOBS.values())


def test_run_one_job_into_a_folder(spark, small_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "years")
    assert main(["mean_yield_by_year", small_dir, "--out", out, "--show", "2"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "mean_yield" in capsys.readouterr().out

"""The command-line runner lists the jobs and writes a job's result."""

import os

from vitalframe.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs())
    assert {"clinical_risk_profile", "full_check_suite", "merge_customers_batch"} <= listed


def test_runs_a_job_to_parquet(spark, sf001, workdir):
    out = os.path.join(workdir, "census")
    assert main(["table_census", sf001, "--output", out]) == 0
    rows = {r.table_name: r.row_count for r in spark.read.parquet(out).collect()}
    assert len(rows) == 6 and rows["customers"] == spark.read.parquet(
        os.path.join(sf001, "customers.parquet")).count()

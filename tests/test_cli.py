"""The command-line runner lists the jobs and runs one on a tables folder."""

from vecframe.__main__ import discover_jobs, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "order_revenue_fit_by_flag:" in out and "pair_gd_fit:" in out
    assert "labeled_ols_exact" in discover_jobs()


def test_runs_a_job_to_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "fit")
    assert main(["run", "order_revenue_fit_by_flag", sf0001, "--out", out]) == 0
    rows = {r.l_returnflag: r.n for r in spark.read.parquet(out).collect()}
    assert rows == {"A": 1081, "N": 1110, "R": 1096}


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2

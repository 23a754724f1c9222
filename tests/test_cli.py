"""The command-line runner lists jobs and writes a job's result."""

from pennant import cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_hr" in out and "stream_leader_ingest" in out and "_clean_events" not in out


def test_run_writes_result(spark, small, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["run", "top_hr", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() <= 20

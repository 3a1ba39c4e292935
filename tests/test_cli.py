import os
import subprocess
import sys


def test_cli_lists_and_runs_a_job(spark, sf_small, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    listed = subprocess.run([sys.executable, "-m", "tidepool", "list"], cwd=repo, capture_output=True, text=True,
                            timeout=120)
    names = {line.split()[0] for line in listed.stdout.splitlines() if line.strip()}
    assert {"category_summary_per_minute", "decode_records", "critical_temperature_stream"} <= names
    assert "user_records" not in names and "run_ingest" not in names
    out = tmp_path / "summary"
    ran = subprocess.run([sys.executable, "-m", "tidepool", "run", "category_summary_per_minute",
                          "--tables", sf_small, "--out", str(out)], cwd=repo, capture_output=True, text=True,
                         timeout=600)
    assert ran.returncode == 0, ran.stderr[-2000:]
    from tidepool.plans import sales

    assert spark.read.parquet(str(out)).count() == sales.category_summary_per_minute(spark, sf_small).count()

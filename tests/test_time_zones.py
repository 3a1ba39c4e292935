"""Results must not depend on the session or process time zone."""

import json
import os
import subprocess
import sys
import textwrap

from tidepool.plans import purchases


def _micros(df):
    return sorted([r.transaction_id, r.t] for r in df.selectExpr("transaction_id", "unix_micros(txn_ts) AS t").collect())


def test_increment_and_polls_ignore_time_zones(spark, sf_small, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "zones.py"
    script.write_text(textwrap.dedent(f"""
        import json, sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.session.timeZone", "America/Los_Angeles").getOrCreate())
        from tidepool.plans import purchases
        def micros(df):
            return sorted([r.transaction_id, r.t] for r in
                          df.selectExpr("transaction_id", "unix_micros(txn_ts) AS t").collect())
        print("RESULT" + json.dumps([micros(purchases.table_increment(spark, {sf_small!r})),
                                     micros(purchases.purchase_poll_series(spark, {sf_small!r}))]))
    """))
    env = dict(os.environ, TZ="Asia/Tokyo")
    out = subprocess.run([sys.executable, str(script)], capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    line = [x for x in out.stdout.splitlines() if x.startswith("RESULT")][0]
    elsewhere = json.loads(line[len("RESULT"):])
    here = [_micros(purchases.table_increment(spark, sf_small)), _micros(purchases.purchase_poll_series(spark, sf_small))]
    assert elsewhere == here and here[0]

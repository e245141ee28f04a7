"""Jobs that keep state resume in a new process; models follow their data."""

import os
import subprocess
import sys

from pyspark.sql import functions as F
from versadoc.operators.ordered import asof_merge

JOB = """
import sys
from versadoc.session import build_session
from versadoc.streaming.jobs import streaming_json_ingest
spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": sys.argv[1]})
rows = streaming_json_ingest(spark, sys.argv[2]).collect()
print("RESULT", len(rows), len({r.uri for r in rows}), sum(hash((r.uri, r.version)) % 1000003 for r in rows))
"""


def test_a_stream_resumes_in_a_new_process(tmp_path, small_tables):
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p or os.getcwd() for p in sys.path), "PYTHONHASHSEED": "0"}
    run = lambda: subprocess.run([sys.executable, "-c", JOB, str(tmp_path), small_tables], env=env, capture_output=True, text=True, check=True).stdout.split("RESULT")[1].split()
    first = run()
    assert int(first[0]) == int(first[1]) > 0 and run() == first


def test_many_latest_requests_for_one_key_are_split(spark):
    requests = spark.range(20_000).select(F.col("id").alias("request"), F.lit("/hot").alias("uri"), F.lit(None).cast("long").alias("at"))
    versions = spark.range(1, 101).select(F.lit("/hot").alias("uri"), F.col("id").alias("version"))
    found = asof_merge(requests, versions, "uri", "at", "request", num_partitions=8)
    assert found.groupBy("matched_version").count().collect() == [(100, 20_000)]

"""Jobs find their files again in a new application."""

import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from agora.streaming import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
got = sorted(map(tuple, jobs.streaming_payment_type_totals(spark, sys.argv[2]).collect()))
print("RESULT", len(spark.sparkContext._jsc.sc().getCheckpointDir().get()) > 0, got)
"""


def test_a_stream_resumes_in_a_second_process(tiny, scratch_dir):
    run = lambda: subprocess.run([sys.executable, "-c", JOB, f"{scratch_dir}/shared", tiny], capture_output=True, text=True, timeout=300)
    first, second = run(), run()
    assert "RESULT" in first.stdout, first.stderr[-2000:]
    assert first.stdout == second.stdout
    found = subprocess.run(["find", f"{scratch_dir}/shared", "-path", "*commits/*", "-name", "[0-9]*"], capture_output=True, text=True).stdout.split()
    assert len(found) == len({f.rpartition("/")[2] for f in found}) > 0  # one stream, whose batches ran once

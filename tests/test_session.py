"""The shared work folder, in a process of its own without any Spark defaults."""

import os
import subprocess
import sys

SCRIPT = """
from reviewlens.session import build_session, checkpoint_root, cut_lineage, work_path
spark = build_session("local[1]")
first, second = checkpoint_root(spark), checkpoint_root(spark)
assert first == second, (first, second)
path = work_path(spark, "table")
spark.range(5).write.parquet(path)
assert spark.read.parquet(path).count() == 5
assert cut_lineage(spark.range(3)).count() == 3
assert checkpoint_root(spark) == first
spark.stop()
print("same folder")
"""


def test_work_folder_without_spark_defaults(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": scratch_dir, "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True)
    assert done.returncode == 0 and "same folder" in done.stdout, done.stderr[-2000:]

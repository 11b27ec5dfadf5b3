"""Session set-up and the shared work folder.

Jobs that write tables or keep streaming state need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only a local session with no
such setting gets a fresh private folder, so that tests and laptop runs work
without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from the
# sizes it sees at run time (broadcasting only sides it measured as small),
# splits skewed join partitions and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reviewlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and job outputs.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local session without one gets a new private folder; any
    other session must name a shared folder, since executors on different
    machines cannot see one machine's temporary directory.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        master = spark.sparkContext.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "curated")``."""
    return "/".join([checkpoint_root(spark), "reviewlens", *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the shared checkpoint folder and return a frame reading it.

    The rows are persisted while the checkpoint is written, so the plan runs
    once, not once for the count and again for the files.  The result no
    longer depends on the original plan, so a lost executor recomputes from
    the stored files, not from the sources.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = kept.checkpoint(eager=True)
    kept.unpersist()
    return stored


def output_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Default output folder of ``job`` run on the tables in ``data_dir``.

    Keyed by the input folder, so runs over different inputs never share an
    output, while a re-run over the same input replaces its own output.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag)

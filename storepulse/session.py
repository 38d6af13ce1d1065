"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs on any cluster size.  Adaptive execution
# coalesces small shuffles, splits skewed join partitions (one flagship store or
# one carrier-bag product can hold a large share of all rows) and turns joins
# against small aggregates into broadcast joins once their real size is known.
TUNED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even when the split costs one more (partially aggregated) shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Joins keyed by (bill_id, product_id) may reuse a bill_id partitioning.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "storepulse", extra: dict | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``checkpoint_dir`` is the shared folder (HDFS, object store) where jobs stage
    their tables; Spark accepts it only before the session starts.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(TUNED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder.  A session on a local master, where all tasks share one machine, may
    have neither: it then works beside its SQL warehouse.  On a cluster a missing
    folder is an error, since executors cannot read each other's disks.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("no shared folder: start the session with spark.checkpoint.dir set, "
                             "or pass checkpoint_dir to build_session")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/storepulse-{label}-{uuid.uuid4().hex[:12]}"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose table was written to the end, in order; none if there is no such path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    location = hadoop_path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return []
    found = [entry.getPath() for entry in files.listStatus(location)]
    return sorted(f.getName() for f in found if files.exists(hadoop_path(f, "_SUCCESS")))

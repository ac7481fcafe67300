"""Session helpers: a tuned local session for tests and tools, and shared work folders.

Jobs never create a session themselves; they run on whatever session the caller
passes. Folders for stream checkpoints, staged files and cut lineage come from
``spark.checkpoint.dir`` (the cluster's shared folder); a private folder is set up
only when the session has none, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[8]", app: str = "tidal", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a RocksDB state store."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local session without one gets a private folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tidal-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else root


def local_or_uri(path: str) -> str:
    """``file:`` URIs as plain local paths; other URIs (hdfs://, s3a://, ...) unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = local_or_uri(checkpoint_root(spark))
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path


def materialize(df):
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it back.

    Used before a plan makes several passes over an expensive input (parsing), so
    each pass reads the small materialized rows instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

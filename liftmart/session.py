"""Session construction and the shared working folder.

Jobs that write intermediate tables, checkpoints, models or stream state put
them under the folder the cluster names in ``spark.checkpoint.dir``. The
library never invents a machine-local folder; callers that run without that
setting (a laptop, a unit test) set it before building a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "liftmart",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for the jobs in this package.

    Adaptive execution stays on so that Spark coalesces small shuffle
    partitions, splits skewed join partitions and picks broadcast joins from
    measured sizes at run time. ``shuffle_partitions`` should be sized so a
    partition of the largest shuffle (touches, keyed by customer) stays near
    128-256 MB on the target cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # streams keep every session id they have seen, which outgrows executor memory
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    On a cluster the setting is required. A session with a local master runs
    every executor on this one machine, so when nothing is set there a fresh
    folder in the machine's temporary space is shared by construction; it
    is made once per session and recorded as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="liftmart-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def location_tag(spark: SparkSession, root: str) -> str:
    """A short name for a table location and the files in it, for folders derived from them.

    It changes with any file's name, size or time of change, so that nothing
    derived from older tables is taken for current.
    """
    import hashlib

    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    files = []
    while listed.hasNext():
        file = listed.next()
        files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join([root.rstrip("/"), *sorted(files)]).encode("utf-8")).hexdigest()[:12]

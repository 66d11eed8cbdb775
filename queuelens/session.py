"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on.

    Dates are computed in UTC, and adaptive execution stays on so that
    joins whose small side is only known at run time get broadcast and
    skewed join partitions get split.  Tables partitioned by a few values are written
    with a file open for each value, so a task needn't sort all its rows in memory first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; when nothing is configured, a new folder on the
    cluster's default file system is registered, which all machines share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        hadoop = sc._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"/tmp/queuelens-{uuid.uuid4().hex[:12]}")
        sc.setCheckpointDir(folder.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(folder).toString())
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder.

    Jobs write their tables there when the caller gave no output location,
    so the files stay visible to every executor.
    """
    return f"{checkpoint_dir(spark)}/queuelens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage: later jobs read the stored rows instead of recomputing
    them, and a lost executor only loses work since this point.  Unlike an
    RDD checkpoint, the rows are computed a single time.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists already, so of several callers only one succeeds."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path)
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(marker.getParent())
    try:
        files.create(marker, False).close()
    except Py4JJavaError:
        if files.exists(marker):
            return False
        raise
    return True


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` over the cores when it has fewer partitions than cores.

    For CPU-heavy steps (parsing cells) on inputs that arrive
    in a single split.  A large input already has more partitions than
    cores and is returned unchanged, without a shuffle.  Rows are dealt by their content: in turns,
    each task would first sort all its rows in memory.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:  # the partition count is not available on every backend
        return df
    return df.repartition(cores, *df.columns) if partitions < cores else df

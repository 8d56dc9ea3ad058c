"""Session settings every job relies on, and the shared work folder for written output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Calendar functions (dates, hours, week starts) are defined in UTC.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet timestamps with min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A key repeated in a JSON object keeps its last value instead of failing the line.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Java leaves methods beyond this size uncompiled; Spark then generates several small ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Many small files are listed by this many tasks; by default each file gets a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # What one task reads, and so the memory it takes, stays the same however large the tables are. Packed
    # columns unfold to many times their size.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

INITIAL_SHARES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# The most shuffle shares of which Spark still knows each one's size.
MANY_SHARES = 2000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need; returns the same session."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of the file system that holds it.

    Spark resolves a bare path against the cluster's default file system; code that runs
    outside Spark's readers and writers (a file writer inside a task) must be told which.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as a qualified path.

    Without that setting, the folder registered with ``setCheckpointDir`` is used. If there
    is none either, a local session gets a fresh local folder; a cluster session raises,
    as executors could not read each other's files there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to storage that every executor can reach")
        root = tempfile.mkdtemp(prefix="airsift-")
    root = qualified(spark, root).rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs once (an eager
    checkpoint of an uncached plan computes it twice). The result survives the loss of
    executors, unlike a cache or a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def run_concurrently(tasks, workers: int = 4) -> list:
    """Run independent driver-side tasks (each submitting Spark jobs) on a few threads.

    Jobs from several threads share the cluster, so small jobs (one mart's slice, one
    partition rewrite) overlap instead of leaving executors idle between them.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/airsift-runs/{name}-{uuid.uuid4().hex[:12]}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def saved(df: DataFrame, name: str, shares: int | None = None, compression: str | None = None) -> DataFrame:
    """``df`` written as a Parquet table in a new work folder and read back.

    This cuts the lineage and outlives lost executors, and later reads prune columns. With ``shares``, its
    shuffles are dealt into so many before Spark puts small ones together, so that a group-by over a large
    table holds little of it in one task. Long texts take less disk with ``compression`` by ``zstd``.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    before = spark.conf.get(INITIAL_SHARES, None)
    if shares is not None:
        spark.conf.set(INITIAL_SHARES, str(shares))
    try:
        df.write.parquet(path, compression=compression)
    finally:
        if shares is not None:
            spark.conf.unset(INITIAL_SHARES) if before is None else spark.conf.set(INITIAL_SHARES, before)
    return spark.read.schema(df.schema).parquet(path)

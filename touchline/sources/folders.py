"""Manage versioned output directories so that an interrupted job never exposes a partial table.

Nothing is overwritten or deleted. A table directory contains numbered versions (``v00000001``,
``v00000002``, ...). Jobs write the next version, and readers use the latest one with Spark's
``_SUCCESS`` marker. A *release* is a multi-table version whose marker is written after its last
table. Expiring old versions is left to the storage retention policy.

Paths are accessed through the Hadoop FileSystem API, so any storage that Spark supports will work.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_DIGITS = 8
VERSION_PATTERN = "v" + "[0-9]" * VERSION_DIGITS + "*"

# Maximum number of concurrent Spark jobs or storage calls issued by the driver.
DRIVER_THREADS = 32

# Number of tasks per core for parallel directory listing.
LISTING_TASKS_PER_CORE = 2


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the directory for ``DataFrame.checkpoint`` if it is unset, and return its path.

    On a cluster, ``spark.checkpoint.dir`` must point to storage shared by all nodes. Only a
    local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {
        conf_key: spark.conf.get(conf_key, None) for conf_key in settings
    }
    try:
        for conf_key, value in settings.items():
            spark.conf.set(conf_key, value)
        yield
    finally:
        for conf_key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, value)


def get_batched_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return session settings that batch multiple directory listings into each task.

    By default Spark launches one task per directory, up to 10,000, and launch overhead far exceeds listing time.
    """
    n_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)}


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query created and run in this context as soon as it finishes.

    By default, these files stay on executor disks until the next garbage collection, so a job
    with several large shuffles would need disk space for all of them at once.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files."""
    ensure_checkpoint_dir(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        # The cleanup setting is read when a DataFrame is created, so create a new one with select("*").
        return df.select("*").checkpoint()


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint one iteration of a loop and reset the planner's size estimate.

    A checkpoint preserves the estimate, and a join's estimate is the product of its inputs' estimates.
    With iterative self-joins, its digit count doubles on every iteration until planning takes hours.
    """
    spark = df.sparkSession
    checkpointed_jdf = checkpoint_and_clean_shuffle(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.rdd(), checkpointed_jdf.schema()
        ),
        spark,
    )


def checkpoint_by_key(checkpointed_df: DataFrame, *key: str) -> DataFrame:
    """Rewrite a checkpoint partitioned and sorted by ``key``, so joins on that key shuffle only the other side.

    The key must not be skewed, since Spark can't split partitions on a join side that it doesn't shuffle.
    """
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with session_settings(
        checkpointed_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        n_partitions = max(checkpointed_df.rdd.getNumPartitions(), 2)
        return checkpoint_and_clean_shuffle(
            checkpointed_df.repartition(n_partitions, *key).sortWithinPartitions(*key)
        )


def new_scratch_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path on shared storage for a run with no output directory."""
    return f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    """Return the Hadoop Path class and configuration, cached because the lookup takes several JVM calls."""
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern, sorted by path."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern, without fetching their names."""
    fs, path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(path) or [])


def get_folder_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed write."""
    fs, marker = _get_fs_and_path(spark, f"{directory}/_SUCCESS")
    return fs.exists(marker)


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the ``_SUCCESS`` marker that makes a release visible to readers."""
    fs, marker = _get_fs_and_path(spark, f"{directory}/_SUCCESS")
    fs.createNewFile(marker)


def list_complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """List the paths of a table's complete versions, oldest first."""
    markers = find_paths(spark, f"{table_dir}/{VERSION_PATTERN}/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def get_current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Return the path of the latest complete table version or release, or None if there is none."""
    return max(list_complete_versions(spark, table_dir), default=None)


def get_next_version_path(spark: SparkSession, table_dir: str) -> str:
    """Return the path of a table's next version, skipping version numbers used by interrupted runs."""
    existing_versions = find_paths(spark, f"{table_dir}/{VERSION_PATTERN}")
    last_version = (
        int(existing_versions[-1].rsplit("/v", 1)[1][:VERSION_DIGITS])
        if existing_versions
        else 0
    )
    return f"{table_dir}/v{last_version + 1:0{VERSION_DIGITS}d}"


def compute_input_fingerprint(
    spark: SparkSession, input_paths: list[str], *settings: object
) -> str:
    """Return a short hash of ``settings`` and each input file's path, size and modification time.

    Directories in ``input_paths`` are listed recursively.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_paths)
    )
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((digest, settings)).encode()).hexdigest()[:12]


def resolve_release_path(
    spark: SparkSession, output_dir: str, input_paths: list[str], *settings: object
) -> str:
    """Return the release path for a restartable run.

    The path ends with the result of ``compute_input_fingerprint``. If the latest release has the same
    fingerprint, this run repeats or resumes it and reuses its path. Changed inputs get a new path, so
    a release never mixes tables built from different versions of the input.
    """
    fingerprint = compute_input_fingerprint(spark, input_paths, *settings)
    release_paths = find_paths(spark, f"{output_dir}/{VERSION_PATTERN}")
    if release_paths and release_paths[-1].endswith(fingerprint):
        return release_paths[-1]
    return f"{get_next_version_path(spark, output_dir)}-{fingerprint}"


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool, for work that mostly blocks on Spark jobs or storage I/O."""
    with ThreadPoolExecutor(
        DRIVER_THREADS, initializer=inheritable_thread_target(spark)(lambda: None)
    ) as pool:
        return list(pool.map(func, items))


def commit_staged_path(spark: SparkSession, staged_path: str, final_path: str) -> None:
    """Commit a fully written staging file or directory to its final path with a single rename."""
    fs, source = _get_fs_and_path(spark, staged_path)
    _, target = _get_fs_and_path(spark, final_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {staged_path} to {final_path}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems. The target must not already exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        hadoop_conf,
    )

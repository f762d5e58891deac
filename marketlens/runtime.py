"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write (layer loads, streaming state) keep their files under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only when no such folder is configured, as in a local test run,
is a fresh temporary folder taken and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library is tuned for: adaptive execution with
    partition coalescing and skew-join splitting, and the Spark UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``):
    a machine-local folder would be invisible to the other executors and lost
    with its machine, so its absence is an error there. Only a local-mode
    session without one gets a fresh temporary folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """A stable folder under the checkpoint root for one job over one source.

    The same job over the same source always gets the same folder, so a
    rerun or a restart finds and replaces its own earlier output.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marketlens/{purpose}/{tag}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a plan reads the same intermediate result several times (for
    example a per-product table that is ranked twice): the files land in the
    shared checkpoint folder, so a lost executor does not force the whole
    lineage to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    # Writing a reliable checkpoint runs the plan a second time unless its
    # rows are kept; persist them for the duration of the write.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def parallelism(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to size bucketed plans."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))

"""Working directories on shared storage that all executors can access and that survives their loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is optional only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lagbook-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/lagbook/{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_work_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if set; otherwise log and return a new path for the job's results."""
    if output_dir:
        return output_dir
    work_dir = new_work_dir(spark, prefix)
    log.info("results are kept in %s", work_dir)
    return work_dir


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is small.
    """
    spark = df.sparkSession
    work_dir = new_work_dir(spark, prefix)
    df.write.parquet(work_dir)
    return spark.read.schema(df.schema).parquet(work_dir)

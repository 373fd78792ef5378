"""Session helpers: recommended settings and the shared scratch folder.

Jobs that cut lineage or stage tables write under the folder the session
names in `spark.checkpoint.dir`, which on a cluster is shared storage that
survives the loss of an executor.  The library never invents a local folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "salesmart", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "jobs stage tables and cut lineage there"
        )
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder name under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/salesmart/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then start from the files, also after an executor is lost, and
    read only the columns they need.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_parallel(actions, workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads and return their results in order.

    Spark schedules jobs from several threads side by side, so a pack of
    small writes keeps the executors busy instead of running one job at a
    time.  Each action is a callable without arguments.
    """
    actions = list(actions)
    if len(actions) <= 1 or workers <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        return list(pool.map(lambda action: action(), actions))

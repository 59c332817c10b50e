"""Session settings and shared working folders.

Jobs that write tables, stream checkpoints or cut lineage need a folder every
executor can reach.  They use the cluster's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), never a
machine-local temporary path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; a deployment passes them to the session builder.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Merge session windows inside each task before the shuffle (streaming sessions).
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the shared folder and read back.

    Cuts lineage so that a lost executor repeats no earlier step, and gives
    the optimizer real sizes.  The folder stays until the cluster's clean-up
    of its checkpoint folder, as results may be read at any later time.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

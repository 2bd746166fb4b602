"""Where jobs keep intermediate and published tables.

Jobs that must write (history snapshots, stream checkpoints, exports) take explicit paths. The
convenience jobs in ``riskframe.plans`` derive fresh folders from the session's
``spark.checkpoint.dir``, the shared folder a cluster names for checkpoints. Only a local
session without that setting gets a private temporary folder, registered as its checkpoint
folder so later calls reuse it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="riskframe-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/riskframe/{name}-{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise a DataFrame in the session's checkpoint folder and cut its lineage.

    Used before iterative work (model fitting) or when a long chain of expressions would make
    every later plan expensive to analyse.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write a table as Parquet to a new folder under the checkpoint root and read it back.

    Cuts the lineage like a checkpoint, but keeps wide tables columnar and compressed, so that later
    steps read only the columns they use.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingInputError(RuntimeError):
    """Raised when a named source or layer has no data to read."""

    def __init__(self, source: str, detail: str = ""):
        self.source = source
        super().__init__(f"no input for source '{source}'" + (f": {detail}" if detail else ""))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write there, never to a
    machine-local folder. A session without the setting falls back to a folder
    under its warehouse directory (``spark.sql.warehouse.dir``), the storage a
    cluster already shares for managed tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared folder")
        root = f"{warehouse.rstrip('/')}/_parvis_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint root for one written intermediate table."""
    return f"{checkpoint_root(spark)}/parvis-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return the cut copy.

    A reliable checkpoint survives the loss of the executors that computed it,
    and later plans start from it instead of replaying the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    What follows starts from the files, so a lost executor doesn't repeat the
    work before them, and Spark knows their size when it picks a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def configure(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Settings every job assumes: adaptive execution with skew splitting, UTC."""
    conf = spark.conf
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.session.timeZone", "UTC")
    if shuffle_partitions:
        conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark

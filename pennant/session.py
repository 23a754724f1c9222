"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every pennant session wants: adaptive execution (runtime coalescing,
# skew splitting, broadcast conversion), UTC timestamps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Bound the Arrow batches handed to Python (pages can be large).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
}


# Starting points for a large cluster: many initial shuffle partitions that
# adaptive execution coalesces to ~256 MB each, splitting of skewed join
# partitions, and scan splits sized so a task's input fits executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Keep streaming aggregation state (hourly windows) off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "pennant", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for pennant jobs.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so it must be on
    storage every executor can reach.  When the session has none (a local run
    or a test), a folder under the session's warehouse directory is used and
    registered as the checkpoint directory; on a cluster the setting is needed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = getattr(spark, "sparkContext", None)
    if not root and context is not None:
        root = context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "local")
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_pennant_checkpoints"
        if context is not None:
            context.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh location below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/pennant/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like ``stored``, in one bucket of files for each shuffle partition, by ``column``.

    Joins on that column then read it as it lies and shuffle only the other
    side.  ``df`` should be the outcome of a shuffle by the column, or each
    task writes a file to each bucket.
    """
    spark = df.sparkSession
    label = f"pennant_{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column) \
        .saveAsTable(label, format="parquet", path=work_path(spark, name))
    found = spark.table(label)
    spark.sql(f"DROP TABLE {label}")  # only the name goes: the files of a table with a path of its own stay
    return found

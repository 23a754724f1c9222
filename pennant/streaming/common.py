"""Shared pieces of the streaming jobs.

Every job writes through ``foreachBatch`` into a table laid out as one
``batch_id=N`` folder per micro-batch.  Structured Streaming re-runs the last
uncommitted batch after a restart, with the same input; a batch whose folder
already holds a committed output (its ``_SUCCESS`` marker) is therefore not
written again, and one whose earlier attempt never committed is written
afresh.  Together with the checkpointed source offsets this gives
exactly-once results without a transactional sink, and nothing is ever
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_batch_once(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write one micro-batch's rows to ``path/batch_id=N`` unless that batch already committed.

    Returns whether the rows were written.  Each attempt writes to a hidden
    folder of its own, which becomes the batch's folder once it is complete, so
    an attempt that failed part way leaves nothing that readers see.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    folder = f"{path}/batch_id={batch_id}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return False
    attempt = f"{path}/_attempts/{batch_id}-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, folder) or not files.rename(to(attempt), to(folder)):
        raise RuntimeError(f"{folder} can't be published: it exists without being complete")
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def state_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose streams keep their state on disk, beyond what memory holds."""
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Else every partition of the state reserves four megabytes of disk.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    return session


def read_sink(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """The rows of a batch-folder sink, or an empty frame when no batch has written rows yet."""
    from pyspark.errors import AnalysisException
    if not path_exists(spark, path):
        return spark.createDataFrame([], empty_schema)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], empty_schema)


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet data at ``path`` as a stream, with the schema taken from the data.

    ``path`` may be a folder of files (new files are picked up as they land)
    or a single file, which is read as the only matching file of its folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


# The ``start_*`` functions take ``trigger`` as keyword arguments of
# ``DataStreamWriter.trigger``: the default drains what is available and stops
# (a scheduled job); ``{"processingTime": "1 minute"}`` keeps the stream running.


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query

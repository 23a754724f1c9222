"""Exact de-duplication with keyed state that never expires.

Each document is reduced to a digest of its text without white space.  A
stream of these fingerprints updates a disk-backed state store that keeps, for
every digest ever seen, how many rows carry it and which row stays: its
document id and where its content is stored.  Later arrivals run against the
same state, so a corpus can be de-duplicated as it grows.  Where several rows
share a digest, their full texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.common import SPACES, text_of
from pennant.session import stored, work_path

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition of the state reserves four megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
KEEPER = ("code_points", "doc_id", "file", "position")


def squeezed(text: Column) -> Column:
    """The text without any white space; texts are equal when this is."""
    return F.translate(text, SPACES, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(docs: DataFrame) -> DataFrame:
    """``docs`` itself when its rows can be located in stored files, else a stored copy."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return stored(docs, "documents")


def fingerprints(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One small row per document: digest, id, length in code points (negative), and where its content is."""
    place = docs.metadataColumn("_metadata")
    return docs.select(digest(squeezed(text_of())).alias("digest"), (-F.length(text_of())).alias("code_points"),
                       F.col("doc_id").cast("long").alias("doc_id"), place["file_path"].alias("file"),
                       place["row_index"].alias("position"))


def remember(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Fold fingerprint files that are new below ``arrivals`` into ``state``; return all that is remembered.

    Both are folders on shared storage.  The state holds one row per digest:
    ``copies`` and ``keeper`` (the longest original text, then the smallest
    document id, then the storage position).
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in STATE_CONF.items():
        session.conf.set(key, value)
    rows = session.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
    seen = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct(*KEEPER)).alias("keeper"))
    query = seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.format("statestore").load(state) \
        .select("key.digest", F.col("value.count").alias("copies"), F.col("value.min").alias("keeper"))


def differing_texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests that texts with different bytes share, with each of these texts (normally none)."""
    texts = docs.select(digest(squeezed(text_of())).alias("digest"), squeezed(text_of()).alias("squeezed"))
    return texts.groupBy("digest").agg(F.collect_set("squeezed").alias("texts")).where(F.size("texts") > 1) \
        .select("digest", F.explode("texts").alias("squeezed"))


def marked(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    keeper = F.col("keeper")
    return rows.join(groups, on).select(
        "doc_id", keeper["doc_id"].alias("keep_id"), F.col("copies").alias("group_size"),
        ((F.col("file") == keeper["file"]) & (F.col("position") == keeper["position"])).alias("kept"),
        "digest", "file", "position")


def mark_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs``: which row of its equals stays, and whether it is this one.

    Texts are equal when they are identical without white space; null counts
    as empty, and all empty texts are equal.  The longest original text stays,
    then the smallest ``doc_id`` (null first), and of rows that are alike in
    both exactly one.  Columns: doc_id, keep_id, group_size, kept, digest, and
    the row's ``file`` and ``position``.
    """
    spark, docs = docs.sparkSession, located(docs)
    arrivals = work_path(spark, "fingerprints")
    fingerprints(docs, digest).write.parquet(arrivals)
    rows = spark.read.parquet(arrivals)
    result = marked(rows, remember(spark, arrivals, work_path(spark, "seen")), ["digest"])
    clashes = stored(differing_texts(docs, digest), "digest_clashes")
    if clashes.isEmpty():
        return result
    place = docs.metadataColumn("_metadata")
    apart = docs.select(place["file_path"].alias("file"), place["row_index"].alias("position"),
                        digest(squeezed(text_of())).alias("digest"), squeezed(text_of()).alias("squeezed")) \
        .join(clashes, ["digest", "squeezed"]).join(rows, ["file", "position", "digest"])
    groups = apart.groupBy("digest", "squeezed").agg(F.count("*").alias("copies"),
                                                     F.min(F.struct(*KEEPER)).alias("keeper"))
    return result.join(clashes.select("digest").distinct(), "digest", "left_anti").select(result.columns) \
        .unionByName(marked(apart, groups, ["digest", "squeezed"]))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = located(docs)
    dropped = mark_duplicates(docs).where(~F.col("kept")).select("file", "position")
    place = docs.metadataColumn("_metadata")
    return docs.select(F.struct(*docs.columns).alias("row"), place["file_path"].alias("file"),
                       place["row_index"].alias("position")) \
        .join(dropped, ["file", "position"], "left_anti").select("row.*")

"""Exact duplicates, found by a stream that remembers every text it has seen.

The stream's state holds, for each digest, how many texts had it, the largest
document id among them and where that document's text stands. The state never
expires and lives on disk (RocksDB, with checkpoints in the shared folder), so
later arrivals meet all earlier ones. Equal digests are only a hint: the texts
behind them are compared byte by byte before they count as copies.

Everything here is built from Spark's own DataFrame and SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.storage import saved
from claimlens.operators.joins import broadcast_if_small
from claimlens.session import fresh_dir

# State on disk; stores grow as they fill up instead of reserving room, and only changes are uploaded per batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
GROUPS = "digest STRING, n LONG, latest STRUCT<id: LONG, locator: STRING>, batch LONG"


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def register(spark: SparkSession, arrivals: str, registry: str) -> DataFrame:
    """Takes the digests that newly stand in the folder ``arrivals`` into ``registry``.

    ``arrivals`` holds Parquet files with ``digest``, ``id`` and ``locator``.
    Returns one row per digest seen so far. Call it again when files arrive: the
    state goes on from where it stopped, each file counts once, and a run that
    was broken off is finished by the next one.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for name, value in STATE_SETTINGS.items():
        session.conf.set(name, value)

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{registry}/groups/batch={batch}")

    seen = session.readStream.schema("digest STRING, id LONG, locator STRING").parquet(arrivals)
    (
        seen.groupBy("digest")
        .agg(F.count("*").alias("n"), F.max(F.struct("id", "locator")).alias("latest"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{registry}/state")
        .trigger(availableNow=True)
        .foreachBatch(keep)
        .start()
        .awaitTermination()
    )
    log = spark.read.schema(GROUPS).parquet(f"{registry}/groups")
    return log.groupBy("digest").agg(F.max(F.struct("n", "latest")).alias("last")).select("digest", "last.*")


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest_length: int = 64
) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. Of equal texts the document with the largest id stays. Returns the
    id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. A row without
    an id counts in its group but never stays, unless no row of the group has an
    id: then ``keep_id`` is null. Repeated rows come back as often as they stand
    in ``docs``. ``digest_length`` is the number of hex digits of the SHA-256
    digest that the state is keyed by; the result doesn't depend on it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    folder = fresh_dir(spark, "exact_duplicates")
    found = docs.select("id", F.sha2(normalized(F.col("text")), 256).alias("sha"), F.input_file_name().alias("locator"))
    found = found.select("id", "sha", F.substring("sha", 1, digest_length).alias("digest"), "locator")
    found.write.parquet(f"{folder}/arrivals")
    found = spark.read.schema(found.schema).parquet(f"{folder}/arrivals")

    hits = saved(register(spark, f"{folder}/arrivals", f"{folder}/registry").where("n > 1").select("digest", "latest"))
    copies = found.join(broadcast_if_small(hits), "digest")
    ids = broadcast_if_small(copies.select("id").distinct())
    texts = (
        docs.join(ids.withColumnRenamed("id", "copy"), F.col("id").eqNullSafe(F.col("copy")), "left_semi")
        .select("id", normalized(F.col("text")).alias("text"))
        .withColumn("sha", F.sha2("text", 256))
        .withColumn("digest", F.substring("sha", 1, digest_length))
        .join(broadcast_if_small(hits.select("digest")), "digest", "left_semi")  # rows without an id share no id
    )
    latest = hits.select("digest", F.col("latest.id").alias("id")).join(texts.select("digest", "id", "text"), ["digest", "id"])
    latest = latest.groupBy("digest").agg(F.first("text").alias("other"))
    # Texts that share the digest of another text without being equal to it stand for themselves.
    checked = saved(
        texts.join(latest, "digest", "left").select(
            "id", "sha", "digest", F.when(~F.col("text").eqNullSafe(F.col("other")), F.col("text")).alias("differs")
        )
    )
    groups = checked.groupBy("digest", "differs").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    same = F.col("c.digest").eqNullSafe(F.col("g.digest")) & F.col("c.differs").eqNullSafe(F.col("g.differs"))
    grouped = checked.alias("c").join(groups.alias("g"), same).select("id", "keep_id", "group_size", "sha")
    single = found.join(broadcast_if_small(hits.select("digest")), "digest", "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha"
    )
    return single.union(grouped).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the document that stays for it."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

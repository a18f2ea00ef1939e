"""Landed topics: key/value records with their topic, partition and offset.

On a cluster the topic is read from the broker with ``format("kafka")``; landed
topics are Parquet folders with the same columns, read in batch or as a file
stream. A record is identified by (topic, partition, offset): at-least-once
delivery may land the same record more than once, always as identical rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["topic", "partition", "offset"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)


def read_topic(
    spark: SparkSession,
    path: str,
    topics: Sequence[str] | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
) -> DataFrame:
    """Records of the landed topics in the folder ``path``, from the earliest offset.

    ``topics`` narrows to some topics; the filter reaches the Parquet scan.
    ``file_glob`` keeps only the files of the folder whose names match it.
    """
    if streaming:
        reader = spark.readStream.schema(_landed_schema(spark, path, fmt, file_glob)).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        df = reader.load(path)
    else:
        reader = spark.read.format(fmt)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        df = reader.load(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def reading_options(servers: str, topics: Sequence[str], starting: str = "earliest", most: int | None = None) -> dict[str, str]:
    """Options of a broker stream over ``topics``, with at most ``most`` records a batch.

    ``starting`` counts for the first run only; later ones go on from their checkpoint.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting}
    return options | ({"maxOffsetsPerTrigger": str(most)} if most else {})


def writing_options(servers: str) -> dict[str, str]:
    """Options for publishing to a broker: every copy of the log confirms a record."""
    return {"kafka.bootstrap.servers": servers, "kafka.acks": "all", "kafka.enable.idempotence": "true"}


def read_broker_topic(
    spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest", most: int | None = None
) -> DataFrame:
    """The live topic stream from a Kafka broker (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**reading_options(servers, topics, starting, most)).load()


#: Takes the records of one micro-batch and its id.
Sink = Callable[[DataFrame, int], None]


def folder_sink(path: str) -> Sink:
    """Land records in a folder per micro-batch; a batch that is run again replaces its own."""
    return lambda records, batch_id: records.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def broker_sink(servers: str) -> Sink:
    """Publish records to the broker topics they name.

    The broker sets partition and offset. A batch that is run again publishes its records again.
    """
    def publish(records: DataFrame, batch_id: int) -> None:
        records.select("key", "value", "topic").write.format("kafka").options(**writing_options(servers)).save()

    return publish


def _landed_schema(spark: SparkSession, path: str, fmt: str,
                   file_glob: str | None = None) -> T.StructType:
    reader = spark.read.format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path).schema


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record id.

    Redelivered copies of a record are identical rows, so any columns computed
    from a record are identical too, and removing whole-row duplicates keeps
    exactly one row per (topic, partition, offset). ``df`` must carry the
    record id. Whole-row ``distinct`` runs as a hash aggregation on the row
    with partial de-duplication before the shuffle; keeping one row per id
    with ``dropDuplicates`` would need ``first`` over string and binary
    columns, which forces a sort-based aggregation.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return df.distinct()

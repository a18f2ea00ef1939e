"""The deployed ingest: a record stream appended to a typed catalog table.

The table is created with its column types if it is missing, in a namespace that is created too. Its
checkpoint decides what is new: a restart goes on after the last records that
were committed. Any table provider with a streaming sink will do; file formats such as Parquet keep a
commit log beside the files, so a batch that was cut short is never read.

Records may come from landed files or a live broker, and trades may be published to either:
see ``tidelake.sources.topics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.trades import DEFAULT_DECIMAL, trade_schema
from tidelake.plans.catalog import ensure_table
from tidelake.streaming.pipelines import typed_trade_stream


def start_table_append(
    rows: DataFrame, table: str, checkpoint: str, provider: str = "parquet", every: str | None = None, wait: bool = True
) -> StreamingQuery:
    """Append each micro-batch of a stream to the catalog table ``table``.

    Without ``every`` the query takes all that is there and stops; with it (``"1 minute"``) it looks
    for new rows at that interval until it is stopped.
    """
    writer = rows.writeStream.format(provider).outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.queryName(table.rpartition(".")[2]).toTable(table)
    if wait:
        query.awaitTermination()
    return query


def start_trade_ingest(
    records: DataFrame, table: str, checkpoint: str, decimal_type=DEFAULT_DECIMAL, provider: str = "parquet",
    location: str | None = None, every: str | None = None, wait: bool = True,
) -> StreamingQuery:
    """Append every distinct record of a topic stream to the trade table, created if missing.

    ``records`` is any stream of topic records: ``read_topic(streaming=True)`` or ``read_broker_topic``.
    """
    ensure_table(records.sparkSession, table, trade_schema(decimal_type), provider, location)
    return start_table_append(typed_trade_stream(records, decimal_type), table, checkpoint, provider, every, wait)


def trade_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the trade table holds now."""
    spark.catalog.refreshTable(table)
    return spark.table(table)

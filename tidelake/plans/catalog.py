"""Lake tables exposed to SQL: attaching by name or location, scanning files, running SQL."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException, ArithmeticException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)


def scan_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
               file_glob: str | None = None) -> DataFrame:
    """Every stored row of the files under ``path``, read with ``schema`` (no inference).

    Columns come back in the schema's order whatever order the files store them in.
    """
    reader = spark.read.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path).select(*[f.name for f in schema.fields])


def quoted(name: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def ensure_namespace(spark: SparkSession, table: str) -> None:
    """Create the namespace of ``table``, a name of two parts or more, if it is missing."""
    namespace = table.rpartition(".")[0]
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, provider: str = "parquet", location: str | None = None) -> None:
    """Create the table ``name`` with typed columns, and its namespace, unless they exist.

    Only an existing table is passed over: any other error of the catalog is raised, and so is
    an existing table whose columns differ.
    """
    ensure_namespace(spark, name)
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {provider}{place}")
    held = [(f.name, f.dataType) for f in spark.table(name).schema]
    if held != [(f.name, f.dataType) for f in schema]:
        raise ValueError(f"{name} exists with other columns: {held}")


def attach_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Register the table stored at ``location`` under the catalog name ``name``.

    ``name`` may be ``catalog.namespace.table`` or shorter; the namespace is
    created when missing. Nothing is copied: the catalog points at the files,
    so rows appended later are seen by the next scan.
    """
    ensure_namespace(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def location_of(spark: SparkSession, name: str) -> str:
    """Where the catalog table ``name`` is stored."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def by_location(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The table stored at ``location``, attached by path with no column list."""
    return spark.sql(f"SELECT * FROM {fmt}.`{location}`")


def run_sql(spark: SparkSession, statement: str, attempts: int = 11, pause_s: float = 30.0) -> DataFrame:
    """The result of one SQL statement, planned again if its tables can't be reached.

    A query comes back as a lazy DataFrame; nothing of its result is held, and Spark itself
    repeats failed tasks when it runs. Planning a query reads table metadata, which may fail
    for a moment: it is tried up to ``attempts`` times, ``pause_s`` seconds apart. Errors in
    the statement fail at once, and a statement that writes is never run twice.
    """
    for _ in range(attempts - 1 if is_query(spark, statement) else 0):
        try:
            return spark.sql(statement)
        except PySparkException as err:
            if isinstance(err, (ParseException, AnalysisException, ArithmeticException)):
                raise
            time.sleep(pause_s)
    return spark.sql(statement)


def is_query(spark: SparkSession, statement: str) -> bool:
    """Whether ``statement`` only reads: Spark accepts it as a subquery."""
    try:
        spark.sql(f"EXPLAIN SELECT * FROM (\n{statement}\n)")
    except ParseException:
        return False
    return True

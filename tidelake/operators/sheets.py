"""Sheet exports: CSV files judged, then loaded into all-text tables.

An export is accepted when it has at least one data record, a header whose
names (lower-cased) are non-empty and distinct, records as wide as the header
and no cell over 255 characters. Within one sheet the first accepted export, in
(exported_at, export_id) order, fixes the table's columns for good; a later
export naming a column the table lacks is rejected. Every check is a
higher-order array expression on the split records, so judging runs in the JVM
and a sheet's exports are never gathered in one place: the columns each sheet
fixes come from a ``min_by`` aggregation joined back by sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.csv_text import with_records

MAX_CELL = 255
REASONS = ["empty", "bad_header", "ragged", "too_long", "unknown_column"]


def split_exports(exports: DataFrame) -> DataFrame:
    """Each export with its header (lower-cased names) and data records."""
    split = with_records(exports.select("export_id", "sheet_id", "exported_at", "content"), "content", "records")
    return split.select(
        "export_id",
        "sheet_id",
        "exported_at",
        F.transform(F.get(F.col("records"), 0), lambda h: F.lower(h)).alias("header"),
        F.when(F.size("records") > 1, F.slice("records", 2, F.size("records") - 1))
        .otherwise(F.array().cast("array<array<string>>"))
        .alias("data"),
    )


def file_problem(header: Column, data: Column) -> Column:
    """The first check a file fails on its own, or null."""
    too_long = F.exists(header, lambda c: F.length(c) > MAX_CELL) | F.exists(
        data, lambda r: F.exists(r, lambda c: F.length(c) > MAX_CELL)
    )
    return (
        F.when(header.isNull() | (F.size(data) == 0), "empty")
        .when(
            F.exists(header, lambda h: h == "") | (F.size(F.array_distinct(header)) != F.size(header)),
            "bad_header",
        )
        .when(F.exists(data, lambda r: F.size(r) != F.size(header)), "ragged")
        .when(too_long, "too_long")
    )


def judge_exports(exports: DataFrame, table_columns: list[str] | None = None) -> DataFrame:
    """Every export judged within its sheet as a refresh in export order would.

    ``table_columns`` gives the columns of a table that already exists (all
    exports are then judged against it); without it each sheet's first
    acceptable export fixes them. Columns: export_id, sheet_id, exported_at,
    header, data, table_columns, accepted, reason, n_rows.
    """
    split = split_exports(exports).withColumn("problem", file_problem(F.col("header"), F.col("data")))
    if table_columns is not None:
        judged = split.withColumn("table_columns", F.array(*[F.lit(c) for c in table_columns]))
    else:
        order = F.struct("exported_at", "export_id")
        fixed = (
            split.where(F.col("problem").isNull())
            .groupBy("sheet_id")
            .agg(F.min_by("header", order).alias("table_columns"))
        )
        judged = split.join(fixed, "sheet_id", "left")
    unknown = F.col("table_columns").isNotNull() & F.exists(
        "header", lambda h: ~F.array_contains(F.col("table_columns"), h)
    )
    reason = F.coalesce(F.col("problem"), F.when(unknown, F.lit("unknown_column")))
    return judged.select(
        "export_id", "sheet_id", "exported_at", "header", "data", "table_columns",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.size("data").cast("bigint")).alias("n_rows"),
    )


def first_columns(exports: DataFrame) -> list[str] | None:
    """The columns that the exports of one sheet fix: the header of the first without a problem of its own."""
    sound = split_exports(exports).where(file_problem(F.col("header"), F.col("data")).isNull())
    return sound.agg(F.min_by("header", F.struct("exported_at", "export_id"))).first()[0]


def export_rows(judged: DataFrame, columns: list[str], keep: tuple[str, ...] = (),
                row_no: bool = False) -> DataFrame:
    """Data records of the given exports as rows of ``columns``, matched by name.

    A column the export lacks is null. ``keep`` carries export columns along;
    with ``row_no`` a column of that name numbers records from 1 per export.
    """
    exploded = judged.select(
        *keep, "header", F.posexplode("data").alias("pos", "record")
    )
    cells = F.map_from_arrays(F.col("header"), F.col("record"))
    return exploded.select(
        *keep,
        *([(F.col("pos") + 1).alias("row_no")] if row_no else []),
        *[cells[c].alias(c) for c in columns],
    )


def header_of(judged: DataFrame, sheet_id: str) -> list[str] | None:
    """The columns a sheet's first accepted export fixed, if any."""
    row = (
        judged.where((F.col("sheet_id") == sheet_id) & F.col("accepted"))
        .select("table_columns")
        .limit(1)
        .first()
    )
    return list(row["table_columns"]) if row else None

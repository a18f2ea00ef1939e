"""Feed frames from the market-data socket, validated and split into trades.

Each frame is parsed once as a VARIANT; validation reads the JSON types the
frame actually carries (``schema_of_variant``), so a string where a number
belongs, a fraction in a trade time or an integer beyond 64 bits are told apart
without any Python in the path. The text is parsed wrapped in brackets, so a
frame counts as JSON only when it is exactly one value: trailing text after the
object makes the wrapped array invalid.

Checks, in order: ``not_json`` (not exactly one JSON object), ``no_type``
(type missing or not a string), ``no_data`` (a ``trade`` frame whose data is
missing, null or not an array), ``bad_trade`` (a ``trade`` element that is not
an object, lacks a string s or an integer t, or has c, p or v that is neither
null nor a number). Frames of other types are never rejected for other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.columns import with_parsed

NOT_JSON, NO_TYPE, NO_DATA, BAD_TRADE = "not_json", "no_type", "no_data", "bad_trade"


def _kind(v: Column) -> Column:
    """The JSON type of a variant value, as Spark names it; null when absent."""
    return F.schema_of_variant(v)


def _trade_ok(e: Column) -> Column:
    def kind(field: str) -> Column:
        return F.coalesce(_kind(F.variant_get(e, f"$.{field}", "variant")), F.lit("VOID"))

    def num_ok(field: str) -> Column:
        return kind(field).rlike("^(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL)")

    # an element that is no object has no s
    return (kind("s") == "STRING") & (kind("t") == "BIGINT") & num_ok("c") & num_ok("p") & num_ok("v")


def parse_frames(frames: DataFrame, *keep: str) -> DataFrame:
    """Frames with their verdict: frame_id, received_at, frame, type, reason, trades, then ``keep``.

    ``trades`` is the data array of a valid ``trade`` frame (else null). Copies
    of a landed frame (equal frame_id) are not removed here: callers remove them
    on the narrow columns they keep, so the shuffle never carries frame text.
    """
    # the text's own digest follows it, so text that closes the array early is no valid JSON
    seal = F.md5(F.col("frame"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("frame"), F.lit(',"'), seal, F.lit('"]')))
    base = with_parsed(frames, wrapped, "w", "frame_id", "received_at", "frame", *keep)
    # null unless it is an object; data is null unless it is an array
    root = F.try_variant_get(F.col("w"), "$[0]", "struct<type variant, data array<variant>>")
    stage = base.select(
        "frame_id", "received_at", "frame", root.alias("root"),
        F.coalesce(F.try_variant_get(F.col("w"), "$[1]", "string") == seal, F.lit(False)).alias("sealed"), *keep,
    )
    one_object = F.col("sealed") & F.col("root").isNotNull()
    has_type = F.coalesce(_kind(F.col("root.type")) == "STRING", F.lit(False))
    ftype = F.variant_get(F.col("root.type"), "$", "string")
    is_trade = ftype == "trade"
    elements = F.col("root.data")
    reason = (
        F.when(~one_object, NOT_JSON)
        .when(~has_type, NO_TYPE)
        .when(is_trade & elements.isNull(), NO_DATA)
        .when(is_trade & ~F.forall(elements, _trade_ok), BAD_TRADE)
    )
    return stage.select(
        "frame_id", "received_at", "frame",
        F.when(one_object & has_type, ftype).alias("type"),
        reason.alias("reason"),
        F.when(reason.isNull() & is_trade, elements).alias("trades"),
        *keep,
    )


def frame_trades(parsed: DataFrame) -> DataFrame:
    """One row per trade of the valid trade frames: frame_id, received_at, pos, c, p, s, t, v.

    Absent or null c, p and v become 0, as the producer publishes them.
    """
    # a filter on trades, such as Spark adds to an inner explode, would judge each frame again
    exploded = parsed.select(
        "frame_id", "received_at", F.posexplode_outer("trades").alias("pos", "e")
    ).where(F.col("pos").isNotNull())

    def num(field: str) -> Column:
        return F.coalesce(F.variant_get(F.col("e"), f"$.{field}", "double"), F.lit(0.0))

    return exploded.select(
        "frame_id", "received_at", F.col("pos").cast("int").alias("pos"),
        num("c").alias("c"), num("p").alias("p"),
        F.variant_get(F.col("e"), "$.s", "string").alias("s"),
        F.variant_get(F.col("e"), "$.t", "bigint").alias("t"),
        num("v").alias("v"),
    )

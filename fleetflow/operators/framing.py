"""Framing and parsing: message -> fragments -> typed fields -> complete readings.

The loader cuts a message at every ``}`` (JSON structure is ignored), puts the
brace back on each piece, parses each piece as one JSON object and reads the
four position fields. A piece that fails is never dropped: it yields a reading
whose fields after the first failure take defaults. All three steps are narrow
column expressions, so they pipeline in one stage with no exchange.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.jsonfields import (
    MALFORMED, double_value, int32_field, literal_text, parse_fragment, plain_values, scalar_text)
from fleetflow.schema import DEFAULTS, READING_COLUMNS


def split_pieces(payload: Column) -> Column:
    """Pieces of a payload cut at ``}`` with the semantics of Java's ``String.split``.

    Trailing empty pieces are dropped, leading and inner ones kept; an empty
    payload gives one empty piece, a payload of only ``}`` gives none, and a null
    payload gives null (no rows once exploded).
    """
    body = F.rtrim(payload, F.lit("}"))
    return F.when((payload == "") | (body != ""), F.split(body, "}"))


def split_objects(messages: DataFrame) -> DataFrame:
    """One row per fragment: envelope columns, ``pos`` (0-based) and ``fragment``."""
    keep = [c for c in messages.columns if c != "payload"]
    return (messages
            .select(*keep, F.posexplode(split_pieces(F.col("payload"))).alias("pos", "piece"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    F.concat(F.col("piece"), F.lit("}")).alias("fragment")))


def extract_fields(fragments: DataFrame) -> DataFrame:
    """Parse each fragment and read the four fields independently, null where unreadable.

    ``is_json`` is true when the fragment is exactly one JSON object. The parsed
    struct is produced by a generator so that later filters on the fields cannot
    be rewritten into several parses of the same text. Most devices send plain objects,
    whose values are taken from the text directly; all others go through the parser.
    """
    plain = F.col("_plain").isNotNull() & (F.size("_plain") == 4)
    parsed = (fragments.select("*", F.explode(F.array(plain_values(F.col("fragment")))).alias("_plain"))
              .select("*", F.explode(F.array(F.when(plain, None).otherwise(parse_fragment(F.col("fragment"))))).alias("_j")))
    is_json = plain | F.col(f"_j.{MALFORMED}").isNull()

    def field(k: int, kind: str, value: Column) -> Column:
        # Adding zero turns -0.0 into 0.0, as the parser does.
        text = F.col("_plain")[k].cast(kind)
        return F.when(plain, text + F.lit(0.0) if kind == "double" else text).when(is_json, value)

    # Each value has a generator of its own too: in one projection their code is a method too long for the JVM to compile.
    for name, value in (
            ("timestamp", field(0, "string", literal_text(F.col("_j.timestamp"), F.col("fragment"), "timestamp"))),
            ("deviceid", field(1, "int", int32_field(F.col("_j.deviceid")))),
            ("latitude", field(2, "double", double_value(scalar_text(F.col("_j.latitude"))))),
            ("longitude", field(3, "double", double_value(scalar_text(F.col("_j.longitude")))))):
        parsed = parsed.select("*", F.explode(F.array(value)).alias(name))
    return parsed.select(*fragments.columns, is_json.alias("is_json"), "timestamp", "deviceid", "latitude", "longitude")


def default_on_error(fields: DataFrame) -> DataFrame:
    """Complete readings: keep the fields read before the first null, default the rest.

    ``fields_read`` (0-4) counts the leading non-null values in the order
    timestamp, deviceid, latitude, longitude. No output column is null.
    """
    n = (F.when(~F.col("is_json") | F.col("timestamp").isNull(), 0)
          .when(F.col("deviceid").isNull(), 1)
          .when(F.col("latitude").isNull(), 2)
          .when(F.col("longitude").isNull(), 3)
          .otherwise(4))
    keep = [c for c in fields.columns
            if c not in ("is_json", "timestamp", "deviceid", "latitude", "longitude")]
    staged = fields.select(*keep, "timestamp", "deviceid", "latitude", "longitude",
                           n.alias("fields_read"))

    def field(name: str, k: int) -> Column:
        typed = F.lit(DEFAULTS[name]).cast(fields.schema[name].dataType)
        return F.when(F.col("fields_read") >= k, F.col(name)).otherwise(typed).alias(name)

    return staged.select(
        *[c for c in keep],
        field("timestamp", 1),
        field("deviceid", 2),
        field("latitude", 3),
        field("longitude", 4),
        F.col("fields_read").cast("int").alias("fields_read"),
    )


def readings(messages: DataFrame, keep_fragment: bool = False) -> DataFrame:
    """Messages in the envelope -> one complete reading per fragment.

    The finished rows pass through a generator, so that later filters on the
    reading (``fields_read == 4``, coordinate ranges) stay above it instead of
    being rewritten into repeated evaluations of the parsing expressions.
    """
    out = default_on_error(extract_fields(split_objects(messages)))
    cols = [c for c in READING_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in cols and (keep_fragment or c != "fragment")]
    return out.select(F.inline(F.array(F.struct(*cols, *extra))))

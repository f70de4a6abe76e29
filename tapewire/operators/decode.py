"""Routing and decoding: raw topic rows to typed records.

All functions take and return DataFrames and work on batch and streaming
input alike.  Only the wire decoders run Python; everything after them is
built-in Spark expressions.  The key is decoded and filtered on before any
payload is decoded, so each payload is parsed once, by the decoder of its
own stream only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.functions import udfs, wire

POSITION = ["src_partition", "src_offset"]

# One instrument row as read from JSON text, its values still typed as written.
ROW_JSON_DDL = "array<struct<code: variant, data: variant>>"
NUMBERS = "^ARRAY<(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def tag_messages(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Label every topic row with its key's ``stream`` and ``pan``.

    A NULL or malformed key gives NULL labels; an empty key gives ``''``.
    Returns ``src_partition, src_offset, stream, pan, value`` and the raw
    columns named in ``keep``.
    """
    extra = list(keep or [])
    return raw.select(*POSITION, udfs.decode_key("key").alias("_key"), "value", *extra).select(
        *POSITION,
        F.col("_key.stream").alias("stream"),
        F.col("_key.pan").alias("pan"),
        "value",
        *extra,
    )


def route_stream(tagged: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """Rows whose label equals ``name`` exactly; returns ``src_partition, src_offset, value`` (and ``keep``)."""
    return tagged.where(F.col("stream") == F.lit(name)).select(*POSITION, "value", *(keep or []))


def route_raw(raw: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """Tag and route in one step, keeping only what the payload decoder needs (and ``keep``)."""
    extra = list(keep or [])
    tagged = tag_messages(raw.select(*POSITION, "key", "value", *extra), keep=extra)
    return route_stream(tagged, name, keep=extra)


def _flatten(routed: DataFrame, decoded: Column, columns: list[str]) -> DataFrame:
    """The fields of ``decoded``, then the columns that ``routed`` has beside position and payload."""
    kept = [c for c in routed.columns if c not in (*POSITION, "value")]
    return routed.select(*POSITION, decoded.alias("_rec"), *kept).select(
        *POSITION, *[F.col(f"_rec.`{c}`").alias(c) for c in columns], *kept
    )


def decode_snapshots(routed: DataFrame) -> DataFrame:
    """Routed ``account_snapshot`` rows to the 14 snapshot fields, raw epoch integers.

    A payload that fails to decode keeps its row, with every field NULL.
    """
    return _flatten(routed, udfs.decode_snapshot("value"), wire.SNAPSHOT_COLUMNS)


def decode_trades(routed: DataFrame) -> DataFrame:
    """Routed ``trade`` rows to the 13 trade fields, trade id and log time included."""
    return _flatten(routed, udfs.decode_trade("value"), wire.TRADE_COLUMNS)


def decode_instrument_records(routed: DataFrame) -> DataFrame:
    """Routed ``elixir_instrument`` rows to report records with typed rows.

    ``rows`` is ``array<struct<code string, data array<double>>>``; the typed
    form is what the position view reads, so no JSON is made or parsed there.
    """
    return _flatten(routed, udfs.decode_instrument("value"), wire.INSTRUMENT_COLUMNS)


def _number_json(x: Column) -> Column:
    """A double as a JSON number token; NaN and infinities as bare tokens."""
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(x.cast("string"))
    )


def row_json(row: Column) -> Column:
    """One instrument row as ``{"code":...,"data":[...]}``.

    ``to_json`` would quote NaN as the string ``"NaN"``; numbers here stay
    numbers, with NaN written as the bare token JSON readers of this data
    accept (as the archived reports do).
    """
    code_object = F.to_json(F.struct(row["code"].alias("code")))
    numbers = F.array_join(F.transform(row["data"], _number_json), ",")
    return F.concat(
        F.regexp_replace(code_object, "}$", ""),
        F.lit(',"data":['),
        F.coalesce(numbers, F.lit("")),
        F.lit("]}"),
    )


def instrument_rows_as_json(records: DataFrame) -> DataFrame:
    """Typed report records to the stored form: each row as a JSON object text."""
    return records.withColumn("rows", F.transform("rows", row_json))


def decode_instruments(routed: DataFrame) -> DataFrame:
    """Routed ``elixir_instrument`` rows to report records whose rows are JSON text."""
    return instrument_rows_as_json(decode_instrument_records(routed))


def instrument_rows(records: DataFrame) -> DataFrame:
    """One typed row per instrument in each decoded report.

    Returns ``src_partition, src_offset, row_pos, code, data``; ``row_pos``
    counts from 0 in message order.  NULL records and empty reports give none.
    """
    return records.select(*POSITION, F.posexplode("rows").alias("row_pos", "_row")).select(
        *POSITION,
        F.col("row_pos").cast("int").alias("row_pos"),
        F.col("_row.code").alias("code"),
        F.col("_row.data").alias("data"),
    )


def with_parsed_row(df: DataFrame, text: str, code: str = "code", data: str = "data") -> DataFrame:
    """Add ``code`` and ``data`` parsed from the JSON text column ``text``.

    Text that is not a JSON object (broken, an array, a scalar) or is NULL
    gives NULL for both.  For an object, ``code`` is its ``code`` value and
    ``data`` its ``data`` array as doubles, or ``[]`` when ``data`` is absent,
    null or not an array of numbers.  ``NaN`` reads as NaN; escapes are
    decoded; spacing and key order do not matter.

    Each text is parsed once, as the first of two elements of a JSON array.  An
    array of another length shows that the text is not one whole value.
    """
    wrapped = F.concat(F.lit("["), F.col(text), F.lit(",{}]"))
    staged = df.withColumn("_parsed", F.from_json(wrapped, ROW_JSON_DDL, {"allowSingleQuotes": "false"}))
    row = F.get("_parsed", F.lit(0))
    is_object = (F.size("_parsed") == 2) & row.isNotNull()
    numbers = F.when(F.schema_of_variant(row["data"]).rlike(NUMBERS), F.try_variant_get(row["data"], "$", "array<double>"))
    clean = F.when(~F.exists(numbers, lambda x: x.isNull()), numbers)
    name = F.when(F.schema_of_variant(row["code"]) == "STRING", F.variant_get(row["code"], "$", "string"))
    return (
        staged.withColumn(code, F.when(is_object, name))
        .withColumn(data, F.when(is_object, F.coalesce(clean, F.array().cast("array<double>"))))
        .drop("_parsed")
    )


def parse_instrument_rows(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stored reports with JSON-text rows to one typed row per element.

    Common columns are copied raw; ``row_pos`` counts from 0.  ``keep`` names
    further report columns to carry beside each row.
    """
    common = ["ds", "instance", "market_type", "event_time", "log_time", *(keep or [])]
    exploded = reports.select(
        *POSITION, *common, F.posexplode("rows").alias("row_pos", "_text")
    ).withColumn("row_pos", F.col("row_pos").cast("int"))
    return with_parsed_row(exploded, "_text").select(*POSITION, *common, "row_pos", "code", "data")


def decode_failures(raw: DataFrame) -> DataFrame:
    """Quarantine of the topic rows no view can use, with their raw bytes.

    ``reason`` is ``bad_key`` (NULL or malformed key), else ``unknown_stream``
    (label not one of the three streams), else ``bad_payload`` (payload NULL
    or malformed for its labelled type).  Returns
    ``src_partition, src_offset, stream, reason, key, value``.
    """
    tagged = raw.select(*POSITION, "key", "value", udfs.decode_key("key").alias("_key"))
    known = F.col("_key.stream").isin(*wire.KNOWN_STREAMS)
    checked = tagged.select(
        *POSITION,
        "key",
        "value",
        F.col("_key.stream").alias("stream"),
        F.col("_key").isNull().alias("_bad_key"),
        known.alias("_known"),
        udfs.payload_failed(F.col("_key.stream"), F.col("value")).alias("_bad_payload"),
    )
    reason = (
        F.when(F.col("_bad_key"), F.lit("bad_key"))
        .when(~F.col("_known"), F.lit("unknown_stream"))
        .when(F.col("_bad_payload"), F.lit("bad_payload"))
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*POSITION, "stream", "reason", "key", "value")
    )

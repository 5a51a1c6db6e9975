"""Decoding and validation of frames and topic records.

Every decoder parses each payload once with a typed schema (see
:mod:`tickwatch.functions.json`) and splits records into usable rows and
rejects with one reason, so a bad record is set aside instead of stopping a
job or entering detector state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import json as J
from tickwatch.functions.time import epoch_seconds, event_time

TICK_OUT = ["partition", "seq", "code", "trade_price", "trade_volume", "raw_timestamp", "timestamp"]
FRAME_TICK_OUT = ["landed_file", "line_no", "code", "trade_price", "trade_volume",
                  "raw_timestamp", "timestamp"]


# ---- compact tick records -------------------------------------------------

def classify_tick_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tick records with typed fields, ``seq`` = offset and ``reason`` (null when valid).

    ``keep`` names further columns of the records to keep.
    """
    text = J.utf8(F.col("value"))
    return (J.with_parsed(records, text, J.TICK_FIELDS, ["partition", "offset", *keep])
            .select("partition", "offset", F.col("_text").alias("value"),
                    J.reject_reason(list(J.TICK_FIELDS)).alias("reason"),
                    F.col("offset").alias("seq"),
                    F.col("_j.code").alias("code"),
                    F.col("_j.trade_price").alias("trade_price"),
                    F.col("_j.trade_volume").alias("trade_volume"),
                    F.col("_j.raw_timestamp").alias("raw_timestamp"),
                    event_time(F.col("_j.timestamp")).alias("timestamp"), *keep))


def decode_tick_records(records: DataFrame) -> DataFrame:
    """Valid compact ticks: (partition, seq, code, price, volume, raw_timestamp, timestamp).

    Within a market, ``seq`` (the record offset) gives arrival order because
    a market's records share one topic partition.
    """
    return classify_tick_records(records).filter(F.col("reason").isNull()).select(*TICK_OUT)


def tick_record_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be scored: (partition, offset, value text, reason)."""
    return (classify_tick_records(records).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


# ---- landed frames ---------------------------------------------------------

def classify_frames(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed frames with the detector fields parsed and a ``reason`` (null when they make a tick)."""
    base = ["landed_file", "line_no", "payload", *keep]
    return (J.with_parsed(frames, F.col("payload"), J.FRAME_FIELDS, base)
            .select(*base,
                    J.reject_reason(list(J.FRAME_FIELDS)).alias("reason"),
                    F.col("_j.code").alias("code"),
                    F.col("_j.trade_price").alias("trade_price"),
                    F.col("_j.trade_volume").alias("trade_volume"),
                    F.col("_j.timestamp").alias("raw_timestamp")))


def frames_to_ticks(frames: DataFrame) -> DataFrame:
    """Compact ticks from landed frames; other payload fields are ignored."""
    return (classify_frames(frames).filter(F.col("reason").isNull())
            .withColumn("timestamp", event_time(epoch_seconds(F.col("raw_timestamp"))))
            .select(*FRAME_TICK_OUT))


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames that cannot become ticks, with their payload unchanged and one reason."""
    return (classify_frames(frames).filter(F.col("reason").isNotNull())
            .select("landed_file", "line_no", "payload", "reason"))


def frame_codes(frames: DataFrame) -> DataFrame:
    """Frames whose payload is a JSON object with a text code, with that ``code``.

    Only the code is parsed, so a frame with a broken price still has a code.
    """
    return (J.with_parsed(frames, F.col("payload"), {"code": "string"}, frames.columns).drop("_text")
            .filter(~F.col("_j_corrupt") & F.col("_j.code").isNotNull())
            .withColumn("code", F.col("_j.code")).drop("_j", "_j_corrupt"))


def flag_frames(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classified frames with ``has_code``: the payload is a JSON object with a text code.

    A frame with a broken price still has a code; only such frames are parsed again, for the code alone.
    """
    has_code = (F.when(F.col("reason") == J.MALFORMED, J.has_text(F.col("payload"), "code"))
                .otherwise(F.col("code").isNotNull()))
    return classify_frames(frames, keep).withColumn("has_code", has_code)


def routable_frames(flagged: DataFrame) -> DataFrame:
    """Flagged frames with a text code, marked ``tick_ok`` when they also make a valid tick.

    Carries landed_file, line_no, payload, code, trade_price, trade_volume,
    raw_timestamp and reason (null for a valid tick).
    """
    return (flagged.filter("has_code").drop("has_code")
            .withColumn("tick_ok", F.col("reason").isNull()))


def unusable_frames(flagged: DataFrame) -> DataFrame:
    """Flagged frames with no text code (or no JSON object), with their payload and reason."""
    return (flagged.filter(~F.col("has_code"))
            .select("landed_file", "line_no", "payload",
                    F.coalesce(F.col("reason"), F.lit(J.MALFORMED)).alias("reason")))


# ---- raw frame records -----------------------------------------------------

RAW_FIELDS = {"name": "string", "trade_price": "double", "trade_volume": "double",
              "timestamp": "bigint"}


def decode_raw_records(records: DataFrame) -> DataFrame:
    """Raw frame records as typed core fields plus the number of top-level fields.

    Fields of the wrong type come out null; NaN and Infinity tokens stay as
    such. A value that is not a JSON object gives nulls.
    """
    text = J.utf8(F.col("value"))
    typed = F.from_json(text, ", ".join(f"`{k}` {v}" for k, v in RAW_FIELDS.items()))
    numbers = ["trade_price", "trade_volume"]

    def number(name: str) -> Column:
        value = F.col(f"_j.{name}")
        return F.when(J.is_finite(value) | ~J.has_quoted_number(F.col("_text"), numbers), value)

    return (records
            .select("partition", "offset", J.utf8(F.col("key")).alias("code"),
                    text.alias("_text"), typed.alias("_j"))
            .withColumn("n_fields", F.when(J.is_object(F.col("_text")), J.top_level_field_count(F.col("_text"))))
            .withColumn("_obj", F.col("n_fields").isNotNull())
            .select("partition", "offset", "code",
                    F.when(F.col("_obj"), F.col("_j.name")).alias("name"),
                    *[F.when(F.col("_obj"), number(c)).alias(c) for c in numbers],
                    F.when(F.col("_obj"), F.col("_j.timestamp")).alias("raw_timestamp"),
                    "n_fields"))


def raw_records_as_ticks(records: DataFrame) -> DataFrame:
    """Raw frame records that are usable ticks, ``seq`` = offset, in the tick layout."""
    text = J.utf8(F.col("value"))
    return (J.with_parsed(records, text, J.FRAME_FIELDS, ["partition", "offset"])
            .filter(J.reject_reason(list(J.FRAME_FIELDS)).isNull())
            .select("partition", F.col("offset").alias("seq"),
                    F.col("_j.code").alias("code"),
                    F.col("_j.trade_price").alias("trade_price"),
                    F.col("_j.trade_volume").alias("trade_volume"),
                    F.col("_j.timestamp").alias("raw_timestamp"),
                    event_time(epoch_seconds(F.col("_j.timestamp"))).alias("timestamp")))


# ---- published alerts ------------------------------------------------------

ALERT_FIELDS = {"code": "string", "alert_type": "string", "trade_price": "double",
                "trade_volume": "double", "rate": "double", "raw_timestamp": "bigint"}

DETECTOR_OF_TOPIC = {"alerts_plain": "plain", "alerts_stream": "stream"}


def _alert_time(value: Column) -> Column:
    """A timestamp from a variant: integer epoch seconds, or ISO-8601 text with a zone."""
    seconds = F.when(J.json_type(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    text = F.when(J.json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))
    # Digits beyond microseconds are cut, and a zone such as +0900 gets its colon.
    iso = F.regexp_replace(F.regexp_replace(text, r"(\.\d{6})\d+", "$1"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    shape = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
    return F.coalesce(event_time(seconds), F.when(text.rlike(shape), iso.try_cast("timestamp")))


def decode_alert_records(records: DataFrame, detectors: dict[str, str] = DETECTOR_OF_TOPIC,
                         with_seq: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Published alerts of both detectors in one typed form.

    The timestamp may be integer epoch seconds or ISO text; number text
    forms do not matter. Records missing a field or with a wrong type are
    left out. ``with_seq`` also reads and requires the tick's ``seq``, and
    ``keep`` names further columns of the records to keep.
    """
    text = J.utf8(F.col("value"))
    fields = dict(ALERT_FIELDS, timestamp="variant") | ({"seq": "bigint"} if with_seq else {})
    mapping = F.create_map(*[x for k, v in detectors.items() for x in (F.lit(k), F.lit(v))])
    out = (J.with_parsed(records, text, fields, ["topic", "partition", "offset", *keep])
           .withColumn("timestamp", _alert_time(F.col("_j.timestamp")))
           .filter(J.reject_reason(list(fields), finite=("trade_price", "trade_volume", "rate")).isNull()
                   & F.col("timestamp").isNotNull())
           .select("topic", "partition", "offset",
                   mapping[F.col("topic")].alias("detector"),
                   *[F.col(f"_j.{c}").alias(c) for c in ("code", "alert_type", "rate", "trade_price",
                                                         "trade_volume", "raw_timestamp")],
                   "timestamp", *([F.col("_j.seq").alias("seq")] if with_seq else []), *keep))
    return out

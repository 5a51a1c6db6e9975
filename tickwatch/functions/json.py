"""Decoding and validating JSON payloads with Spark's built-in parser.

One typed ``from_json`` per record does both jobs. The payload is parsed as
the value of a one-field object, because Spark reads only the first value of
a text and would not see what follows it. Spark fills the corrupt-record
column when that is not JSON or when a number field holds something else. A
string column hides which JSON type it was read from. Where it holds what could
be a number, an object or the like, the payload is parsed again as a variant,
which tells.

Reasons, first that applies:
    malformed      payload null, empty, not JSON, not an object, or a
                   required field of the wrong type
    missing_field  a required field absent or null
    not_finite     price or volume is NaN or infinite
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"
PARSE_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NOT_FINITE = "not_finite"

# Fields of a landed frame that the detectors use, with their JSON types.
FRAME_FIELDS = {
    "code": "string",
    "trade_price": "double",
    "trade_volume": "double",
    "timestamp": "bigint",
}

# Fields of a compact tick record.
TICK_FIELDS = {
    "code": "string",
    "trade_price": "double",
    "trade_volume": "double",
    "raw_timestamp": "bigint",
    "timestamp": "bigint",
}


def _parse(text: Column, fields: dict[str, str], **options: str) -> Column:
    """The payload's named fields as ``r``, next to the corrupt-record column."""
    inner = ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())
    return F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), f"r struct<{inner}>, `{CORRUPT}` string",
                       PARSE_OPTIONS | options)


def is_continued(text: Column) -> Column:
    """Whether a payload goes on after its object in a way that :func:`_parse` takes for further fields.

    ``{...},"x":1`` fits into the one-field object but not into an array. A
    payload that ends with its first closing brace cannot go on, and the pattern
    spares most others the second parse.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", PARSE_OPTIONS).isNotNull()
    first = F.substring_index(text, "}", 1)
    return (F.when(F.octet_length(first) + 1 == F.octet_length(text), False)
            .when(text.rlike(r'\}\s*,\s*"'), ~alone).otherwise(False))


def _is_text(text: Column, name: str, value: Column) -> Column:
    """Whether the payload's field ``name``, read as the string ``value``, is a text and not another JSON value."""
    other = value.rlike(r"^([-+]?(\d|INF|Inf|NaN)|true$|false$|\{|\[)")
    kind = json_type(_parse(text, {name: "variant"})["r"][name])
    return F.when(other, F.coalesce(kind.isin("STRING", "VOID"), F.lit(True))).otherwise(True)


def has_text(text: Column, name: str) -> Column:
    """Whether the payload is one JSON object whose field ``name`` is a text, whatever its other fields hold."""
    parsed = _parse(text, {name: "string"})
    value = parsed["r"][name]
    return F.coalesce(value.isNotNull() & parsed[CORRUPT].isNull() & ~is_continued(text) & _is_text(text, name, value),
                      F.lit(False))


def is_object(text: Column) -> Column:
    """Whether the whole text is one JSON object."""
    parsed = _parse(text, {"code": "variant"})
    return F.coalesce(parsed["r"].isNotNull() & parsed[CORRUPT].isNull() & ~is_continued(text), F.lit(False))


def json_type(value: Column) -> Column:
    """STRING, BIGINT, VOID and so on for a variant; null if the field is absent."""
    return F.schema_of_variant(value)


def has_quoted_number(text: Column, numbers: Sequence[str]) -> Column:
    """Whether the payload is JSON without bare NaN and Infinity tokens.

    Spark also reads the quoted texts "NaN" and "Infinity" as numbers. If a
    field came out so and this is true, the payload holds text there.
    """
    strict = _parse(text, dict.fromkeys(numbers, "string"), allowNonNumericNumbers="false")
    return strict[CORRUPT].isNull()


def with_parsed(df, text: Column, fields: dict[str, str], keep: list[str], name: str = "_j"):
    """``keep`` columns, the text as ``_text`` and its parse as ``name``, parsed once per row.

    The parse is a struct of the fields, or null when the payload is not a JSON
    object. Fields of type ``variant`` stay variants. The column ``name`` with
    ``CORRUPT`` after it tells whether a field has the wrong type or the text is
    no JSON; it is a column of its own so that it is not computed where nobody
    asks for it.

    A filter on the parse would otherwise be pushed below the projection
    with ``from_json`` copied into it, parsing every record twice. Exploding
    a one-element array puts a Generate between them that filters cannot
    cross.
    """
    texts = [f for f, kind in fields.items() if kind == "string"]
    numbers = [f for f, kind in fields.items() if kind == "double"]
    parsed = df.select(*keep, text.alias("_text"), _parse(text, fields).alias("_p"))
    r, payload = F.col("_q.r"), F.col("_text")
    wrong = F.coalesce(is_continued(payload), F.lit(False))
    for f in texts:
        wrong = wrong | F.when(r[f].isNotNull(), ~_is_text(payload, f, r[f])).otherwise(False)
    odd = F.lit(False)
    for f in numbers:
        odd = odd | F.coalesce(~is_finite(r[f]), F.lit(False))
    if numbers:
        wrong = wrong | F.when(odd, has_quoted_number(payload, numbers)).otherwise(False)
    return (parsed.select(*keep, "_text", F.explode(F.array(F.col("_p"))).alias("_q"))
            .select(*keep, "_text", r.alias(name), (F.col(f"_q.{CORRUPT}").isNotNull() | wrong).alias(name + CORRUPT)))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def reject_reason(required: Sequence[str], finite: Sequence[str] = ("trade_price", "trade_volume"),
                  name: str = "_j") -> Column:
    """The first reason a record cannot be used, or null when it is valid.

    For rows of :func:`with_parsed`, called with the same ``name``.
    """
    text, parsed = F.col("_text"), F.col(name)
    missing = F.lit(False)
    for field in required:
        missing = missing | parsed[field].isNull()
    not_finite = F.lit(False)
    for field in finite:
        not_finite = not_finite | ~is_finite(parsed[field])
    return (
        F.when(text.isNull() | parsed.isNull() | F.col(name + CORRUPT), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(not_finite, F.lit(NOT_FINITE))
    )


def utf8(binary: Column) -> Column:
    """Bytes of a topic key or value as UTF-8 text; null stays null."""
    return binary.cast("string")


def top_level_field_count(text: Column) -> Column:
    """Number of top-level fields of a JSON object, null when not an object.

    ``json_object_keys`` is exact but its parser rejects NaN and Infinity
    tokens; those records fall back to a map parse.
    """
    keys = F.json_object_keys(text)
    as_map = F.from_json(text, "map<string,string>")
    return F.when(keys.isNotNull(), F.size(keys)).when(as_map.isNotNull(), F.size(as_map)).cast("int")

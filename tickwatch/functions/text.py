"""Text helpers for notifications and archived lines."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tickwatch.functions.stats import plain_decimal
from tickwatch.functions.time import local_text

# Webhook message defaults: bot name and the icon of each alert kind.
BOT_NAME = "Alert Bot"
PRICE_ICON = ":whale2:"
OTHER_ICON = ":rotating_light:"


def notification_text(code: Column, alert_type: Column, ts: Column, price: Column,
                      volume: Column, rate: Column, zone: str = "UTC") -> Column:
    """A titled message: the market and alert kind, then time, price, volume and rate."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("*"), code, F.lit(" "), alert_type, F.lit(" alert*")),
        F.concat(F.lit("- :calendar: time: "), local_text(F.unix_seconds(ts), zone)),
        F.concat(F.lit("- :dollar: price: "), plain_decimal(price)),
        F.concat(F.lit("- :receipt: volume: "), plain_decimal(volume)),
        F.concat(F.lit("- :bar_chart: rate: "), plain_decimal(rate)))


def icon_for(alert_type: Column) -> Column:
    return F.when(alert_type == "price", F.lit(PRICE_ICON)).otherwise(F.lit(OTHER_ICON))


# A JSON escape: a surrogate pair, a single \uXXXX, or any other escaped character.
_ESCAPE = re.compile(r"\\u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})"
                     r"|\\u([0-9a-fA-F]{4})|\\.", re.DOTALL)


def _unescape_one(m: re.Match) -> str:
    if m.group(1):
        hi, lo = int(m.group(1), 16), int(m.group(2), 16)
        return chr(0x10000 + ((hi - 0xD800) << 10) + (lo - 0xDC00))
    if m.group(3):
        cp = int(m.group(3), 16)
        # ASCII escapes (quotes, control characters) must stay escaped;
        # lone surrogates cannot be written as text.
        if cp < 0x80 or 0xD800 <= cp <= 0xDFFF:
            return m.group(0)
        return chr(cp)
    return m.group(0)


def unescape_non_ascii_text(s: str | None) -> str | None:
    """JSON text with \\uXXXX escapes of non-ASCII characters written as the characters."""
    if s is None or "\\u" not in s:
        return s
    return _ESCAPE.sub(_unescape_one, s)


def archived_line(value: str | None) -> str | None:
    """A record's value as one line of JSON that :func:`archived_value` turns back.

    A JSON object stays as it is, except that non-ASCII characters are
    written as themselves and line breaks between its tokens become spaces.
    Any other text becomes a JSON string.
    """
    if value is None:
        return None
    try:
        is_object = isinstance(json.loads(value), dict)
    except (ValueError, RecursionError):
        is_object = False
    if not is_object:
        return json.dumps(value, ensure_ascii=False)
    return unescape_non_ascii_text(value).replace("\r", " ").replace("\n", " ")


@pandas_udf(StringType())
def archived_lines(values: pd.Series) -> pd.Series:
    """:func:`archived_line` over Arrow batches."""
    return values.map(archived_line)


def archived_value(line: Column) -> Column:
    """The object or text that an archived line holds."""
    text = F.from_json(F.concat(F.lit('{"text":'), line, F.lit("}")), "text string")["text"]
    return F.when(line.startswith('"'), text).otherwise(line)

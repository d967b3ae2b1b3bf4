"""Tick message codecs.

A tick message is UTF-8 JSON such as
``{"symbol": "QXV", "price": 182.55, "timestamp": "2024-03-05T14:30:01.250000"}``.
Each field stands alone: it is taken only when it has the expected JSON type,
so a price sent as a string, a symbol sent as a number, or a timestamp that
is not a local date-time become NULL, and a value that is not a JSON object
makes all three NULL.

Most messages are plain: just these three fields, in this order, without escapes. One
pattern recognizes them, and their fields are cut out of the text. All others take one
``from_json``, which costs several times as much and gives the same fields. It reads the
text fields as variants, which know their JSON type, and the message as the first
element of an array that ends with a marker, so text after the object shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time as sent: local date-time, optional fraction of up to 6 digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
# Event time as published: always six fraction digits, UTC, no offset.
PUBLISH_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A message whose fields stand between fixed quotation marks, with at most one space
# between its parts. A price of another form, such as a negative one or one with an
# exponent, is left to the parser. No part is tried twice, which keeps matching cheap.
PLAIN_MESSAGE = (
    r'^\{ ?+"symbol" ?+: ?+"[ !#-\[\]-~]*+" ?+, ?+"price" ?+: ?+(?:0|[1-9]\d{0,14}+)(?:\.\d{1,15}+)?+ ?+, ?+'
    r'"timestamp" ?+: ?+"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+" ?+\}\z'
)

_END = "end of message"
_TICK_JSON = f"array<struct<symbol: variant, price: double, timestamp: variant, `{_END}`: boolean>>"


def _text_value(value: Column) -> Column:
    """The text of a JSON string; NULL for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_plain(text: Column) -> Column:
    """Whether the fields can be cut out of the message text as it stands."""
    return F.coalesce(text.rlike(PLAIN_MESSAGE), F.lit(False))


def tick_document(text: Column) -> Column:
    """The message text parsed once: its object, then the end marker."""
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))
    return F.from_json(marked, _TICK_JSON, {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})


def plain_parts(text: Column) -> Column:
    """The text of a plain message, cut at its quotation marks."""
    return F.split(text, '"')


def tick_fields(plain: Column, parts: Column, doc: Column) -> list[Column]:
    """symbol, price and timestamp_text of a message: taken from ``parts``, its cut text,
    if it is ``plain``, else from ``doc``, its parsed form. Pass column references: the
    fields sit in conditional branches, which do not share repeated work."""
    whole = (F.size(doc) == 2) & F.get(doc, F.lit(1))[_END]
    tick = F.get(doc, F.lit(0))
    price = F.substring_index(F.substring_index(F.get(parts, F.lit(6)), ",", 1), ":", -1).try_cast("double")
    return [
        F.when(plain, F.get(parts, F.lit(3))).when(whole, _text_value(tick["symbol"])).alias("symbol"),
        F.when(plain, price).when(whole, tick["price"]).alias("price"),
        F.when(plain, F.get(parts, F.lit(9))).when(whole, _text_value(tick["timestamp"])).alias("timestamp_text"),
    ]


def parse_event_time(text: Column, plain: Column) -> Column:
    """ISO local date-time text -> TIMESTAMP in the (UTC) session zone. In a ``plain``
    message the text is known to have that form."""
    return F.when(plain | text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def encode_tick(symbol: Column, price: Column, tick_timestamp: Column) -> Column:
    """Tick -> UTF-8 JSON bytes with symbol, price and a 6-digit timestamp."""
    return F.encode(
        F.to_json(
            F.struct(
                symbol.alias("symbol"),
                price.alias("price"),
                F.date_format(tick_timestamp, PUBLISH_TIME_FORMAT).alias("timestamp"),
            )
        ),
        "UTF-8",
    )


def two_decimals(x: Column) -> Column:
    """Fixed 2-decimal text rounded from the exact binary value (2.675 -> 2.67).

    ``format_number`` rounds through java.text.DecimalFormat, which works on
    the double's exact binary expansion, unlike ``format_string``."""
    return F.call_function("format_number", x, F.lit("0.00"))


def console_line(timestamp_text: Column, symbol: Column, price: Column, n_ticks: Column, avg: Column) -> Column:
    """``[T] S: price=P rolling_avg(N ticks)=A``, the plain consumer's line."""
    return F.concat(
        F.lit("["),
        F.coalesce(timestamp_text, F.lit("")),
        F.lit("] "),
        symbol,
        F.lit(": price="),
        two_decimals(price),
        F.lit(" rolling_avg("),
        n_ticks.cast("string"),
        F.lit(" ticks)="),
        two_decimals(avg),
    )

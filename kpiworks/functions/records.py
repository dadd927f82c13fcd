"""Decoding raw stream payloads.

Producers send UTF-8 JSON objects whose values are all text. Payloads are decoded without
ever failing a batch: invalid UTF-8, malformed JSON and JSON that is not an object give NULL,
so callers can route such records to a dead-letter output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(data: Column | str) -> Column:
    """The payload bytes as text; NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(_col(data).cast("string"))


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object, which white space may surround.

    The text must parse as the first of two elements of an array whose second is a zero: trailing text,
    a second value or a bracket of its own would end the array early or add elements. Single quotes
    and raw line breaks within strings are no JSON."""
    t = _col(text)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]")))
    element = lambda i: F.try_variant_get(pair, f"$[{i}]", "string")
    return t.rlike(r"^[ \t\r\n]*\{") & F.coalesce((element(1) == "0") & F.is_variant_null(
        F.coalesce(F.try_variant_get(pair, "$[2]", "variant"), F.parse_json(F.lit("null")))), F.lit(False))


def _computed_once(df, **columns: Column):
    """``df`` with columns that later filters and expressions read but never compute again: the
    optimizer would otherwise copy their expressions into each place that uses them."""
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def with_payload(df, fields: list[str], data_col: str = "data"):
    """Decode the payload once per row: adds ``_text`` (UTF-8 text or NULL), ``_keys`` (the
    object's keys, NULL unless it is a JSON object) and ``_obj`` (the named fields as text,
    NULL unless it is one JSON object). Later expressions read these columns instead of
    parsing the payload again for every field."""
    schema = ", ".join(f"`{f}` string" for f in fields)
    staged = _computed_once(df, _text=utf8_text(data_col))
    staged = _computed_once(staged, _json=F.when(is_json_object("_text"), F.trim(F.translate("_text", "\t\r\n", "   "))))
    return _computed_once(staged, _keys=F.json_object_keys("_json"),
                          _obj=F.from_json("_json", schema, {"mode": "PERMISSIVE"})).drop("_json")


def named(keys: Column | str, name: str) -> Column:
    """True when the decoded key list names the field (even with a JSON null value)."""
    return F.array_contains(_col(keys), F.lit(name))


def field(obj: Column | str, name: str) -> Column:
    """Text of one field of a decoded object; NULL when absent or JSON null."""
    return _col(obj).getField(name)


def is_decimal_text(text: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``12``, ``-3.50`` or ``.5``."""
    return _col(text).rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")


def to_decimal(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal from text; NULL when it is not a decimal number or does not fit."""
    t = _col(text)
    return F.when(is_decimal_text(t), F.trim(t).try_cast(f"decimal({precision},{scale})"))


def to_double(text: Column | str) -> Column:
    """Double from text (``'4.0'`` is 4); NULL when blank or not a number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def to_int(text: Column | str, type_name: str = "int") -> Column:
    """Integer from text; NULL when blank or not an integer (``'4.0'`` is not one)."""
    return F.trim(_col(text)).try_cast(type_name)


def encode_records(df, key_col: str, columns: list[str] | None = None):
    """Table rows as keyed stream records: ``partition_key`` and ``data``, a UTF-8 JSON object
    holding every value as text (NULL values are left out), as producers send them."""
    cols = columns or df.columns
    payload = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]))
    return df.select(F.col(key_col).cast("string").alias("partition_key"),
                     F.encode(payload, "UTF-8").alias("data"))


def decode_envelope(text: Column | str) -> Column:
    """Base64 text of a delivery envelope to its payload bytes; NULL when not valid Base64."""
    return F.try_to_binary(_col(text), F.lit("base64"))


def encode_envelope(data: Column | str) -> Column:
    """Payload bytes to single-line Base64 text (the line breaks ``base64`` inserts removed)."""
    return F.regexp_replace(F.base64(_col(data)), r"[\r\n]", "")

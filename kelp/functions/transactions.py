"""Decoding of JSON transaction payloads ``{"name":..,"amount":..,"time":..}``.

Each payload is parsed once. ``name`` and ``time`` are read as VARIANT so that
a JSON null, a missing field and the field's JSON type can be told apart;
``amount`` is read as text, which keeps a number's sign (``-0.0``) and accepts a
quoted number. A repeated field counts by its last occurrence and extra fields
are ignored.

Outcome of a record, first that applies:

- ``dropped``: null value, or name missing or ``""``;
- ``malformed_json``: the value is not one JSON object;
- ``bad_name``: name is null or not a scalar;
- ``bad_amount``: amount missing, null, or not a number or numeric text;
- ``missing_time``: time missing or null;
- ``accepted``: everything else. A time that is not a strict UTC instant is
  accepted; its record takes a fallback time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kelp.functions.times import STRICT_INSTANT

PAYLOAD_SCHEMA = "array<struct<name: VARIANT, amount: STRING, time: VARIANT>>"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

ACCEPTED = "accepted"
DROPPED = "dropped"
REJECT_REASONS = ("malformed_json", "bad_name", "bad_amount", "missing_time")


def parse_payload(value: Column) -> Column:
    """The payload as a struct of raw fields (VARIANT name and time); null unless
    it is one JSON object and nothing else.

    It is parsed as the element of an array, since the parser ignores what
    follows a whole document. The filter refers to the parsed array by name, so it is parsed once."""
    parsed = F.array(F.from_json(F.concat(F.lit("["), value, F.lit("]")), PAYLOAD_SCHEMA, _JSON_OPTIONS))
    return F.when(value.rlike(r"\}\s*$"), F.get(F.get(F.filter(parsed, lambda x: F.size(x) == 1), 0), 0))


def _spelled(value: Column, name: Column) -> Column:
    """A decimal ``name`` as the payload spells it: the last number of that size given as a name.

    The parser would turn 1.50 into 1.5. Inside texts the quotes around a field are escaped, so they don't match."""
    numbers = F.regexp_extract_all(value, F.lit(r'"name"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(numbers, lambda x: x.try_cast("double") == F.try_variant_get(name, "$", "double"))
    return F.try_element_at(same, F.lit(-1))


def payload_fields(value: Column, parsed: Column) -> dict[str, Column]:
    """The fields of a payload parsed by :func:`parse_payload`, for :func:`payload_columns`.

    Select them as columns first: their types, texts and instants are then made once per record.
    """
    name_type = F.schema_of_variant(parsed["name"])
    name = F.variant_get(parsed["name"], "$", "string")
    time_text = F.variant_get(parsed["time"], "$", "string")
    return {
        "is_object": parsed.isNotNull(),
        "name_type": name_type,
        "name": F.when(name_type.rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.coalesce(_spelled(value, parsed["name"]), name)).otherwise(name),
        "amount": F.when(parsed["amount"].rlike(_NUMBER), parsed["amount"].try_cast("double")),
        "time_type": F.schema_of_variant(parsed["time"]),
        "time_text": time_text,
        "instant": F.when(time_text.rlike(STRICT_INSTANT), time_text.try_cast("timestamp")),
    }


def payload_columns(value: Column, fields: Column, fallback_time: Column) -> dict[str, Column]:
    """Typed columns and the outcome of a payload from its :func:`payload_fields`.

    Returns ``status``, ``name``, ``amount``, ``time_text``, ``time_is_text``,
    ``time_ok`` and ``time`` (the instant cut to milliseconds, or
    ``fallback_time`` when the text is not a strict instant).
    """
    name_type, time_type = fields["name_type"], fields["time_type"]
    time_is_text = F.coalesce(time_type == "STRING", F.lit(False))
    time_ok = time_is_text & fields["instant"].isNotNull()
    status = (
        F.when(value.isNull(), F.lit(DROPPED))
        .when(~fields["is_object"], F.lit("malformed_json"))
        .when(name_type.isNull() | (name_type == "STRING") & (fields["name"] == ""), F.lit(DROPPED))
        .when((name_type == "VOID") | name_type.startswith("OBJECT") | name_type.startswith("ARRAY"), F.lit("bad_name"))
        .when(fields["amount"].isNull(), F.lit("bad_amount"))
        .when(time_type.isNull() | (time_type == "VOID"), F.lit("missing_time"))
        .otherwise(F.lit(ACCEPTED))
    )
    return {
        "status": status,
        "name": fields["name"],
        "amount": fields["amount"],
        "time_text": fields["time_text"],
        "time_is_text": time_is_text,
        "time_ok": time_ok,
        "time": F.when(time_ok, F.timestamp_millis(F.unix_millis(fields["instant"]))).otherwise(fallback_time),
    }

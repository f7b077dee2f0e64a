"""Decoding of JSON login messages, with the reason a message is rejected.

Values are parsed into Spark's VARIANT type, which keeps each JSON value's
own type (integer, decimal, string, null), so "an integer id" or "a numeric
timestamp" is checked exactly rather than by a lenient cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Years 1 to 9999, in epoch seconds.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
NUMERIC_TYPES = INTEGER_TYPES + ("DOUBLE", "FLOAT")


def _field_type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def parsed_value(value: Column) -> Column:
    """VARIANT of a UTF-8 JSON object text; NULL when not UTF-8 or not valid JSON.

    The parser stops after the first complete value, so the text is parsed as
    the first element of an array that must go on with the text's digest, which
    the text itself can't hold: anything after the first value is then rejected.
    """
    digest = F.sha2(value, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == digest
    return F.when(F.is_valid_utf8(value) & whole, F.try_variant_get(listed, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    """The value is a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def has_integer(variant: Column, path: str) -> Column:
    """The field holds a JSON integer."""
    return F.coalesce(_field_type(variant, path).isin(*INTEGER_TYPES), F.lit(False))


def has_string(variant: Column, path: str) -> Column:
    """The field holds a JSON string."""
    return F.coalesce(_field_type(variant, path) == F.lit("STRING"), F.lit(False))


def has_string_or_null(variant: Column, path: str) -> Column:
    """The field is present and holds a string or JSON null."""
    return F.coalesce(_field_type(variant, path).isin("STRING", "VOID"), F.lit(False))


def has_number(variant: Column, path: str) -> Column:
    """The field holds a JSON number (integer, decimal or float)."""
    kind = _field_type(variant, path)
    return F.coalesce(kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL("), F.lit(False))


def has_time(variant: Column, path: str) -> Column:
    """The field holds epoch seconds that a timestamp can express."""
    seconds = F.floor(F.try_variant_get(variant, path, "decimal(38,18)"))
    return has_number(variant, path) & F.coalesce(seconds.between(FIRST_SECOND, LAST_SECOND), F.lit(False))


def message_id(variant: Column) -> Column:
    """The integer id of a decoded object, else NULL."""
    return F.when(is_object(variant) & has_integer(variant, "$.id"),
                  F.try_variant_get(variant, "$.id", "bigint"))


def rejection_reason(variant: Column, nullable: tuple[str, ...] = ()) -> Column:
    """'undecodable', 'missing_id', 'missing_field', or NULL for a valid login.

    ``nullable`` names text fields ('user', 'event') that may hold JSON null,
    for producers that publish a missing value as null.
    """
    def text(name: str) -> Column:
        return has_string_or_null(variant, f"$.{name}") if name in nullable else has_string(variant, f"$.{name}")
    complete = text("user") & text("event") & has_time(variant, "$.timestamp")
    return (F.when(~is_object(variant), "undecodable")
            .when(~has_integer(variant, "$.id"), "missing_id")
            .when(~complete, "missing_field"))


def epoch_seconds_floor(variant: Column, path: str = "$.timestamp") -> Column:
    """TIMESTAMP of a numeric epoch-seconds field, cut to whole seconds."""
    seconds = F.try_variant_get(variant, path, "decimal(38,18)")
    whole = F.floor(seconds)
    return F.timestamp_seconds(F.when(whole.between(FIRST_SECOND, LAST_SECOND), whole))

"""Payload formats for validating, decoding and encoding a topic's string values.

``from_json`` alone is unsafe on a changelog. It turns a corrupt payload into null, which is treated
as a delete, and it accepts single quotes, unknown fields and trailing text. Each payload is
therefore validated against a regex generated from its schema, and decoded only if it matches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

# JSON tokens (RFC 8259). Every repeated group is possessive, so Java matches a payload of any
# length without recursion. Unescaped characters are split into two classes because Java has a
# much faster loop for a character class that stays below the surrogate range.
_SPACE = r"[ \t\n\r]*+"
_COMMON_CHARACTERS = r"[\]-\x{D7FF}#-\[ !]*"
_UNICODE_ESCAPE = (
    r"\\u(?i:(?!d[89a-f])[0-9a-f]{4}|d[89ab][0-9a-f]{2}(?-i:\\u)d[c-f][0-9a-f]{2})"
)
_RARE_CHARACTER = rf'\\["\\/bfnrt]|{_UNICODE_ESCAPE}|[\x{{E000}}-\x{{10FFFF}}]'
_STRING = (
    f'"(?>{_COMMON_CHARACTERS})(?:"|(?:(?:{_RARE_CHARACTER}){_COMMON_CHARACTERS})++")'
)
# Spark's parser reads numbers of up to 1,000 digits.
_NUMBER = r"-?(?:0|[1-9]\d{0,399}+)(?:\.\d{1,500}+)?+(?:[eE][+-]?\d{1,9}+)?+"
_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}
_MAX_PARSED_STRING = 20_000_000


@dataclass(frozen=True)
class TextPayload:
    """Plain-text payloads, which are passed through unchanged and are never malformed."""

    def fits(self, text: Column) -> Column:
        return text.isNotNull()

    def decode(self, text: Column) -> Column:
        return text

    def misfit(self, text: Column) -> Column:
        return F.lit(None).cast("string")


@dataclass(frozen=True)
class JsonPayload:
    """Payloads containing exactly one strict JSON value that conforms to ``schema``.

    The schema may contain strings, integers, floating-point numbers, booleans, arrays and
    structs. Struct fields may be null or missing, but not unknown or duplicated. Array elements
    may be null if the type allows it. Integers must have no fraction or exponent and must be
    within their type's range.

    Payloads that Spark cannot decode losslessly are also invalid: those with an unpaired
    surrogate, or with a single string of over 20 million characters.
    """

    schema: StructType | ArrayType

    def fits(self, text: Column) -> Column:
        """Return whether the payload is valid, or null for a tombstone."""
        is_parseable = (
            F.octet_length(text) <= _MAX_PARSED_STRING
        ) | self._parser_accepts(text)
        return (
            text.rlike(rf"\A{_SPACE}{_schema_pattern(self.schema)}{_SPACE}\z")
            & is_parseable
        )

    def decode(self, text: Column) -> Column:
        """Parse a valid payload into a typed value, or return null for a tombstone."""
        return F.from_json(text, self.schema)

    def misfit(self, text: Column) -> Column:
        """Return the reason a payload failed validation.

        One of ``not_json``, ``undecodable``, ``unknown_field`` or ``wrong_shape``.
        """
        lenient_pattern = _schema_pattern(self.schema).replace(
            _UNICODE_ESCAPE, r"\\u[0-9a-fA-F]{4}"
        )
        return (
            F.when(text.rlike(rf"\A{_SPACE}{lenient_pattern}{_SPACE}\z"), "undecodable")
            .when(~_is_single_json_value(text), "not_json")
            .when(_matches_schema(F.try_parse_json(text), self.schema), "unknown_field")
            .otherwise("wrong_shape")
        )

    def _parser_accepts(self, text: Column) -> Column:
        wrapper_schema = (
            StructType().add("value", self.schema).add("failed", StringType())
        )
        wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
        parsed = F.from_json(
            wrapped, wrapper_schema, {"columnNameOfCorruptRecord": "failed"}
        )
        return parsed["failed"].isNull()


Payload = TextPayload | JsonPayload
TEXT = TextPayload()


def encode(value: Column) -> Column:
    """Serialise to canonical JSON: no whitespace, explicit null fields. Tombstones stay null."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_array(encoded_elements: Column) -> Column:
    """Build a JSON array from already encoded elements. Null input returns null."""
    return F.concat(F.lit("["), F.array_join(encoded_elements, ","), F.lit("]"))


def byte_size(*cols: str | Column) -> Column:
    """Return the total size in bytes of string or binary columns, counting nulls as 0."""
    return sum(F.coalesce(F.octet_length(col), F.lit(0)).cast("bigint") for col in cols)


def _schema_pattern(schema: DataType, nullable: bool = False) -> str:
    if nullable:
        return f"(?:{_schema_pattern(schema)}|null)"
    if isinstance(schema, StringType):
        return _STRING
    if isinstance(schema, ArrayType):
        return rf"\[{_comma_separated_pattern(_schema_pattern(schema.elementType, schema.containsNull))}\]"
    if isinstance(schema, StructType):
        return _object_pattern(schema)
    if isinstance(schema, BooleanType):
        return "(?:true|false)"
    if isinstance(schema, DoubleType | FloatType):
        return _NUMBER
    if schema in _INTEGER_BITS:
        limit = 2 ** (_INTEGER_BITS[schema] - 1)
        return f"(?:{_bounded_integer_pattern(limit - 1)}|-{_bounded_integer_pattern(limit)})"
    raise TypeError(f"JSON payloads cannot hold {schema.simpleString()}")


def _bounded_integer_pattern(limit: int) -> str:
    """Build a regex for the integers from 0 to ``limit``, inclusive.

    It matches a number with fewer digits, a smaller number of the same length, or the limit itself.
    """
    digits = str(limit)
    below_limit_patterns = (
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return rf"(?:0|(?!0)(?:\d{{1,{len(digits) - 1}}}+|{'|'.join(below_limit_patterns)}|{digits}))(?!\d)"


def _object_pattern(schema: StructType) -> str:
    """Build a regex for a JSON object with only known fields, each appearing at most once.

    The canonical form is tried first as a fast path.
    """
    value_patterns = {
        field.name: _schema_pattern(field.dataType, nullable=True) for field in schema
    }
    canonical = ",".join(
        f'"{re.escape(name)}":{value}' for name, value in value_patterns.items()
    )
    any_field = "|".join(
        f"{_name_pattern(name)}{_SPACE}:{_SPACE}{value}"
        for name, value in value_patterns.items()
    )
    next_field = f"(?:{any_field}){_SPACE},{_SPACE}"
    duplicate_field = "|".join(
        f"(?={name}){next_field}(?:(?!{name}){next_field})*+{name}"
        for name in map(_name_pattern, value_patterns)
    )
    free_form = _comma_separated_pattern(f"(?!{duplicate_field})(?:{any_field})")
    return rf"\{{(?>{canonical}\}}|{free_form}\}})"


def _name_pattern(name: str) -> str:
    """Build a regex for a quoted field name in which any character may be Unicode-escaped."""
    char_patterns = (rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
    return f'"{"".join(char_patterns)}"'


def _comma_separated_pattern(item: str) -> str:
    return f"{_SPACE}(?:{item}{_SPACE}(?:,{_SPACE}{item}{_SPACE})*+)?+"


def _is_single_json_value(text: Column) -> Column:
    """Return whether the text is a single strict JSON value with no trailing content.

    The variant parser is strict but stops after one value. No trailing text is valid in both a
    single-element array and an object, so the text is wrapped in each and parsed.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"":'), text, F.lit("}")))
    return (
        F.array_size(in_array.cast("array<variant>")).eqNullSafe(1)
        & in_object.isNotNull()
    )


def _matches_schema(value: Column, schema: DataType, nullable: bool = False) -> Column:
    """Return whether a variant conforms to the schema, ignoring unknown fields."""
    if nullable:
        return (
            value.isNull() | F.is_variant_null(value) | _matches_schema(value, schema)
        )
    variant_type = F.schema_of_variant(value)
    if isinstance(schema, ArrayType):
        return variant_type.startswith("ARRAY") & F.forall(
            value.try_cast("array<variant>"),
            lambda element: _matches_schema(
                element, schema.elementType, schema.containsNull
            ),
        )
    if isinstance(schema, StructType):
        field_checks = (
            _matches_schema(
                F.try_variant_get(value, f'$["{field.name}"]', "variant"),
                field.dataType,
                nullable=True,
            )
            for field in schema
        )
        return reduce(and_, field_checks, variant_type.startswith("OBJECT"))
    if schema in _INTEGER_BITS:
        return (variant_type == "BIGINT") & value.try_cast(schema).isNotNull()
    if isinstance(schema, DoubleType | FloatType):
        return variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return variant_type == schema.simpleString().upper()

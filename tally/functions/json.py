"""Strict JSON decoding with Spark's own parser.

``from_json`` (Jackson underneath) rejects cut-off text, arrays and bare
scalars, but it stops after the first value and so accepts text such as
``{"a":1}{"b":2}``. :func:`is_one_object` adds the missing check - that
nothing but white space follows the first object - in the JVM: when the
only closing brace ends the text it holds at once; otherwise the text must
also parse as the only element of an array and as the only field of an
object, which no text with anything after its first value does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# JSON insignificant white space: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"

CORRUPT = "_corrupt_record"

# Parser options: plain JSON only (no single quotes, NaN or comments).
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    # JSON sets no limit on levels or digits.
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def _with_corrupt(schema: StructType) -> StructType:
    if CORRUPT in schema.fieldNames():
        return schema
    return StructType([*schema.fields, StructField(CORRUPT, StringType())])


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with a declared ``schema`` (plus a corrupt-record field).

    Field names match exactly; missing fields and JSON nulls are null. Use
    :func:`is_one_object` on the result to tell records from corrupt text.
    """
    return F.from_json(text, _with_corrupt(schema), _STRICT)


def is_one_object(text: Column, record: Column) -> Column:
    """True only when ``text``, ignoring surrounding white space, is exactly one
    JSON object; ``record`` is ``text`` parsed by :func:`parse_json_object`.

    When the parser accepted an object and the only closing brace is the
    last character, the object ends there and nothing follows it, so only
    text with inner braces is parsed again. Objects may be nested to any depth.
    """
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    parsed = record.isNotNull() & record.getField(CORRUPT).isNull()
    single_brace = F.locate("}", trimmed) == F.length(trimmed)
    # No field is asked for, so the parser only checks the form of what it passes.
    element = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<struct<>>", _STRICT)
    field = F.from_json(F.concat(F.lit('{"r":'), trimmed, F.lit("}")), "r struct<>", _STRICT)
    alone = F.coalesce((F.size(element) == 1) & field.getField("r").isNotNull(), F.lit(False))
    return F.when(~parsed, F.lit(False)).when(single_brace, F.lit(True)).otherwise(alone)


def mark_strings(text: Column) -> Column:
    """JSON ``text`` with an ``s`` before every string value (not before names).

    Fields of it that are parsed as text still tell ``"5"`` from ``5``; see
    :func:`json_string`, :func:`json_integer`, :func:`json_number` and :func:`json_kind`.
    """
    # Once escaped quotes are written by number, each quote left starts or ends a string.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.regexp_replace(plain, r'"([^"]*+)"', '"s$1"')
    return F.regexp_replace(marked, r'"s([^"]*+)"(\s*+:)', '"$1"$2')


def json_string(v: Column) -> Column:
    """The text of a JSON string parsed after :func:`mark_strings`; null for other types."""
    return F.when(v.startswith("s"), F.substr(v, F.lit(2)))


def json_integer(v: Column) -> Column:
    """A JSON integer parsed after :func:`mark_strings`, as BIGINT; null for quoted numbers,
    fractions, other types, and integers beyond the BIGINT range."""
    return F.when(v.rlike(r"^-?[0-9]+\z"), v.try_cast("bigint"))


def json_number(v: Column) -> Column:
    """Any JSON number parsed after :func:`mark_strings`, as DOUBLE; null for other types
    and for numbers beyond the DOUBLE range."""
    number = F.when(v.rlike(r"^-?[0-9]"), v.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def json_kind(v: Column) -> Column:
    """The JSON type of a value parsed after :func:`mark_strings`: string, number, boolean, null, object or array."""
    first = F.left(v, F.lit(1))
    return (
        F.when(v.isNull(), "null")
        .when(first == "s", "string")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def json_fields(text: Column) -> Column:
    """``name`` and ``json_type`` of the fields of a JSON object, each pair once.

    Names that no schema declares are found too, and a name that the object
    repeats with another type gives one entry for each type. Objects whose
    values nest over 1,000 levels deep give null.
    """
    options = {k: v for k, v in _STRICT.items() if k != "columnNameOfCorruptRecord"}
    fields = F.map_entries(F.from_json(mark_strings(text), "map<string, string>", options))
    return F.array_distinct(F.transform(fields, lambda f: F.struct(f.key.alias("name"), json_kind(f.value).alias("json_type"))))


def signed_int_text(text: Column) -> Column:
    """INT from text that is, after trimming spaces, an optional sign and digits.

    Anything else (fractions, exponents, words, values beyond INT) is null;
    the job never fails on bad text.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("int"))


# ISO-8601 date-time with a zone (Z or an offset with or without minutes), optional seconds and fraction.
_ISO_ZONED = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(Z|[+-]\d{2})(?::?(\d{2}))?\z"
# Date-time without zone or fraction, read as UTC.
_PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def timestamp_text(text: Column) -> Column:
    """TIMESTAMP from ISO-8601 text with a zone, or zone-less
    ``YYYY-MM-DD HH:MM:SS`` taken as UTC; null for any other text."""
    date, seconds, zone, minutes = [F.regexp_extract(text, _ISO_ZONED, i) for i in range(1, 5)]
    seconds = F.when(seconds == "", ":00").otherwise(seconds)
    offset = F.when(zone == "Z", zone).otherwise(F.concat(zone, F.lit(":"), F.when(minutes == "", "00").otherwise(minutes)))
    return (
        F.when(text.rlike(_ISO_ZONED), F.concat(date, seconds, offset).try_cast("timestamp"))
        .when(text.rlike(_PLAIN_UTC), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    )

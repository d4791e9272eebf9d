"""SQL expression builders for strict parsing of string fields.

Spark's casts accept values the export format doesn't allow: ``NaN``, ``12d``, a date without a time, a
timestamp with a time zone. A field is therefore cast only if it matches its type's pattern, and is null otherwise.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from plantlake.functions.sql import text_literal

_INTEGER_PATTERN = r"[+-]?\d++"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d++)?",
}

# Matches one field and its trailing comma. A quoted field may contain commas and doubled quotes.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'

# Matches a string or unquoted literal (with its leading colon if it is a member value), or any single character.
_JSON_TOKEN_PATTERN = r'(?s)(?::\s*+)?(?:"(?:[^"\\]++|\\.)*+"|[\w.+-]++)|.'
_JSON_SCALAR_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_field(field: str, data_type: DataType) -> str:
    """Parse a string field as ``data_type``, yielding null if it is empty or malformed."""
    if data_type == StringType():
        return f"nullif({field}, '')"
    cast_expr = f"try_cast({field} AS {data_type.simpleString()})"
    if data_type not in _TYPE_PATTERNS:
        return cast_expr
    pattern = text_literal(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return f"IF({field} RLIKE {pattern}, {cast_expr}, NULL)"


def is_parsable(field: str, data_type: DataType) -> str:
    """Return a predicate matching string fields that are empty or parse as ``data_type``."""
    return f"({field} = '' OR {parse_field(field, data_type)} IS NOT NULL)"


def is_non_blank(line: str) -> str:
    """Return a predicate matching lines that contain more than spaces and control characters."""
    return line + " RLIKE " + text_literal(r"[^\x00-\x20]")


def split_csv_line(line: str) -> str:
    """Split a CSV line into a variable-length array of fields, stripping enclosing quotes."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {text_literal(_CSV_FIELD_PATTERN)}, 1)"
    unquoted = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""IF(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""


def extract_json_scalars(json_expr: str) -> str:
    """Extract a JSON object's string, number and boolean members as an array of ``key``/``value`` structs.

    Spark's parser would normalize numbers, so each scalar is first rewritten as a string prefixed with
    ``=`` to preserve its formatting. Yields null unless the input is exactly one valid object. For
    duplicate keys, the first occurrence is used.
    """
    token_pattern, string_start_pattern, scalar_pattern = map(
        text_literal,
        (_JSON_TOKEN_PATTERN, r'\A:\s*"', rf"\A:\s*({_JSON_SCALAR_PATTERN})\z"),
    )
    prefixed_json = f"""
        array_join(transform(regexp_extract_all({json_expr}, {token_pattern}, 0), token ->
            IF(token RLIKE {string_start_pattern},
               concat(':"=', substr(token, instr(token, '"') + 1)),
               regexp_replace(token, {scalar_pattern}, ':"=$1"'))), '')
    """
    # Wrap the object in an array, since the parser ignores trailing content after a top-level object.
    parsed_objects = f"from_json(concat('[', {prefixed_json}, ',null]'), 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"
    scalar_entries = """
        transform(
            filter(map_entries(found[0]), (member, place) ->
                   startswith(member.value, '=') AND array_position(map_keys(found[0]), member.key) = place + 1),
            member -> struct(member.key AS key, substr(member.value, 2) AS value))
    """
    return f"transform(array({parsed_objects}), found -> IF(size(found) = 2, {scalar_entries}, NULL))[0]"

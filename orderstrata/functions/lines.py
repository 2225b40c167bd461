"""Strict parsing of a single CSV or JSON line into fields.

Spark's built-in readers are permissive: they accept stray quotes and trailing text, and they
normalize numbers. Reporting *why* a line is invalid requires the raw field values.
All regex repetitions are possessive, so matching uses constant stack space for any line length.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_NEXT_JSON_SCALAR = rf'\G([^"\d-]*+)(?:{_JSON_STRING}|{_JSON_NUMBER})'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The key is random so that input data cannot contain or spoof it.
_SENTINEL = f"guard_{uuid4().hex}"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if a quote is misplaced or unclosed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD}),)++\z"),
        regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD}),"), 1),
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``. Empty fields, quoted or not, become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_json_object(line: Column) -> Column:
    """Parse a line into a map of top-level members; null unless it is exactly one valid object.

    Read the map with ``json_entries`` or ``get_json_member``. Before parsing, strings are tagged
    as ``":<content>"`` and numbers as ``"<literal>:"`` to preserve each value's type and original
    text. A sentinel object appended to the line is parsed only if there is no trailing content.
    """
    tagged_line = regexp_replace(line, _NEXT_JSON_SCALAR, '$1"$3:$2"')
    wrapped_line = concat(
        lit(f'{{"{_SENTINEL}":['), tagged_line, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = from_json(
        wrapped_line,
        f"{_SENTINEL} array<map<string,string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(result: Column) -> Column:
        objects = result[_SENTINEL]
        is_valid = result["corrupt"].isNull() & map_contains_key(
            get(objects, 1), _SENTINEL
        )
        return when(is_valid, get(objects, 0))

    # Binding the result to a lambda variable makes Spark parse the line once, not once per use.
    return transform(array(parsed), extract_single_object)[0]


def json_entries(members: Column) -> Column:
    """Return a (``name``, ``member``) struct per distinct key of a ``parse_json_object`` map.

    ``name`` is the unescaped key and ``member`` is its value, as returned by ``get_json_member``.
    """
    tagged_names = array_distinct(map_keys(members))
    # Map lookups scan the keys, so only use them for objects with duplicate keys.
    values = when(size(tagged_names) == size(members), map_values(members)).otherwise(
        transform(tagged_names, lambda name: members[name])
    )
    return zip_with(
        tagged_names,
        values,
        lambda name, value: struct(
            substr(name, lit(2)).alias("name"), value.alias("member")
        ),
    )


def get_json_member(members: Column, name: Column) -> Column:
    """Look up a tagged value in a ``parse_json_object`` map; null if the key is missing.

    Read the result with ``json_type`` or ``json_scalar_text``.
    """
    return try_element_at(members, concat(lit(":"), name))


def json_type(member: Column) -> Column:
    """Return the JSON type of a member's value."""
    return (
        when(member.isNull(), "null")
        .when(member.startswith(":"), "string")
        .when(member.endswith(":"), "number")
        .when(member.startswith("{"), "object")
        .when(member.startswith("["), "array")
        .otherwise("boolean")
    )


def json_scalar_text(member: Column) -> Column:
    """Return a string's content or a number's original text; null for other types."""
    return when(member.startswith(":"), substr(member, lit(2))).when(
        member.endswith(":"), substring_index(member, ":", 1)
    )

"""Strict parsing of JSON strings of any size and nesting depth."""

import uuid

from tallyward.functions.expressions import quoted, named_struct

_UNLIMITED = str(2**31 - 1)
# Accept only standard JSON, but lift the parser limits, which attachments and nested extensions can exceed.
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
    "columnNameOfCorruptRecord": "flaw",
}
# Randomized so that input text cannot use the key to close or spoof its wrapper.
_SENTINEL_KEY = f"key_{uuid.uuid4().hex}"
# Matches a bracket, or everything up to the next bracket outside a string.
_JSON_TOKEN_PATTERN = r'(?s)[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++'


def parse_json_fields(text: str, schema: str) -> str:
    """Parse the fields listed in ``schema`` from a JSON string."""
    options = ", ".join(
        f"{quoted(name)}, {quoted(value)}" for name, value in _OPTIONS.items()
    )
    return f"from_json({text}, {quoted(schema)}, map({options}))"


def parse_wrapped(text: str, **fields: str) -> str:
    """Parse ``text`` in an array with a trailing sentinel, for :func:`unwrap_object` and :func:`is_valid_parse`.

    Spark's parser stops after the first value and ignores trailing content. The wrapper detects this: the
    sentinel is the second array element only if the input is exactly one JSON value.
    """
    element_ddl = ", ".join(
        f"`{name}`: {dtype}"
        for name, dtype in (fields | {_SENTINEL_KEY: "BOOLEAN"}).items()
    )
    wrapped = (
        f"""concat('{{"{_SENTINEL_KEY}":[', {text}, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    )
    return parse_json_fields(
        wrapped, f"STRUCT<{_SENTINEL_KEY}: ARRAY<STRUCT<{element_ddl}>>, flaw: STRING>"
    )


def unwrap_object(wrapper: str) -> str:
    """Extract the parsed object from a :func:`parse_wrapped` result."""
    return f"get({wrapper}.{_SENTINEL_KEY}, 0)"


def is_valid_parse(wrapper: str) -> str:
    """Test whether the wrapped input is exactly one JSON value and all requested fields parsed without error."""
    return f"({wrapper}.flaw IS NULL AND get({wrapper}.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY})"


def is_single_object(text: str) -> str:
    """Test whether ``text`` is exactly one JSON object or JSON null, regardless of its field values."""
    return (
        f"exists(array({parse_wrapped(text)}), wrapper -> {is_valid_parse('wrapper')})"
    )


def stringify_nested(text: str, max_depth: int) -> str:
    """Rewrite well-formed JSON so that arrays and objects nested deeper than ``max_depth`` become JSON strings.

    Spark can read a nested value as text only up to 1,000 levels deep. Encoding it as a string avoids that limit.
    """
    is_open = "token IN ('{', '[')"
    is_close = "token IN ('}', ']')"
    next_state = named_struct(
        depth=f"walk.depth + int({is_open}) - int({is_close})",
        seen="walk.seen + 1",
        cuts=f"""CASE WHEN {is_open} AND walk.depth = {max_depth} THEN array_append(walk.cuts, walk.seen)
            WHEN {is_close} AND walk.depth = {max_depth + 1} THEN array_append(walk.cuts, walk.seen + 1)
            ELSE walk.cuts END""",
    )
    segment = "array_join(slice(tokens, cut + 1, coalesce(get(walk.cuts, n + 1), walk.seen) - cut), '')"
    initial_state = named_struct(depth="0", seen="0", cuts="array(0)")
    segments = f"aggregate(tokens, {initial_state}, (walk, token) -> {next_state}, walk -> transform(walk.cuts, (cut, n) -> {segment}))"
    quote_odd_segments = (
        "(piece, n) -> if(n % 2 = 0, piece, btrim(to_json(array(piece)), '[]'))"
    )
    joined = f"array_join(transform({segments}, {quote_odd_segments}), '')"
    return f"transform(array(regexp_extract_all({text}, r'{_JSON_TOKEN_PATTERN}', 0)), tokens -> {joined})[0]"

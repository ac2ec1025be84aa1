"""Strict parsing of JSON objects into string fields, entirely within the JVM.

`from_json` alone is not enough for a raw layer. It ignores trailing content after the first object, returns partial
results for malformed objects, reformats unquoted values (1.50 becomes 1.5), and fails on deep nesting and long numbers
or keys. It is used as a fast path for typical payloads; all others fall back to a scanner without these limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    is_valid_utf8,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stridelake.functions.binding import let
from stridelake.functions.parsing import is_full_match

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
    "maxStringLen": str(2**31 - 1),
}
_WHITE_SPACE = " \t\r\n"
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# A value that `from_json` might reformat: a container, negative zero, or a number with a decimal point or exponent.
_REFORMATTED_VALUE = r"(?:[\[{]|-0|-?\d++[.eE])"

# Matches text with no such value by checking each colon. A colon after a digit, as in a time, is not a key separator.
_UP_TO_COLON = r"(?>[^:]*)"
_SAFE_COLON = rf"(?:(?<=\d):|:(?!{_SPACE}{_REFORMATTED_VALUE}))"
_NO_REFORMATTED_VALUES = rf"{_UP_TO_COLON}(?:{_SAFE_COLON}{_UP_TO_COLON})*+"

# A bracket and the text up to the next bracket outside a string.
_SEGMENT = rf'[\[\]{{}}](?:[^"\[\]{{}}]++|{_STRING})*+'

# JSON grammar for objects and arrays without nesting.
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_SCALAR = rf"{_SPACE}(?>{_VALID_STRING}|true|false|null|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?){_SPACE}"
_ENTRY = rf"{_SPACE}{_VALID_STRING}{_SPACE}:{_SCALAR}"
_FLAT_CONTAINER = rf"\{{(?>{_ENTRY}(?:,{_ENTRY})*+|{_SPACE})\}}|\[(?>{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})\]"

# The placeholder replaces a nested container in its parent. The delimiter cannot occur in well-formed JSON.
_PLACEHOLDER = " 0 "
_DELIMITER = "\x01"

_DELIMITED_VALUE = f"{_DELIMITER}[^{_DELIMITER}]++{_DELIMITER}"
_MEMBER = rf"\G{_SPACE}[{{,]{_SPACE}({_STRING}){_SPACE}:{_SPACE}({_STRING}|[-+.\w]++|{_DELIMITED_VALUE})"

# Maximum escaped length, in bytes, of one byte of a key.
_ESCAPE_LENGTH = 6


def _from_json(text: Column, keys: Sequence[str]) -> Column:
    return from_json(
        text,
        ", ".join(f"`{key}` string" for key in (*keys, "_seal", "_damage")),
        _OPTIONS,
    )


def _parse_strict(text: Column, keys: Sequence[str]) -> Column:
    """Parse with `from_json`, returning null unless the text is exactly one well-formed object.

    A sentinel member is inserted before the final brace and is parsed only if that brace closes the first object.
    Its value is a hash of the input, so the input cannot spoof it.
    """
    # Trimming decodes the whole string, so skip it when there is nothing to trim.
    body = when(text.endswith("}"), text).otherwise(btrim(text, lit(_WHITE_SPACE)))
    sentinel = xxhash64(text).cast("string")
    members = substring(body.cast("binary"), 1, octet_length(body) - 1).cast("string")
    separator = when(text.contains('"'), ",").otherwise("")
    with_sentinel = when(
        body.endswith("}"),
        concat(members, separator, lit('"_seal":"'), sentinel, lit('"}')),
    )
    parsed = _from_json(with_sentinel, keys)
    return get(
        F.filter(
            array(parsed),
            lambda obj: (obj["_seal"] == sentinel) & obj["_damage"].isNull(),
        ),
        0,
    )


def _split_segments(text: Column) -> Column:
    """Split text before each bracket into structs of index (`place`), `bracket`, trailing `rest` and its `depth`.

    The n-th opening bracket at index p follows p - n closing brackets, so computing depth needs no stack or recursion.
    """

    def parse_segment(segment: Column, index: Column) -> Column:
        bracket = left(segment, lit(1))
        rest = substr(segment, lit(2))
        is_opening = bracket.isin("{", "[")
        return struct(
            index.alias("place"),
            bracket.alias("bracket"),
            rest.alias("rest"),
            is_opening.alias("opens"),
        )

    def add_depths(segments: Column) -> Column:
        def compute_depths(is_opening: bool) -> Column:
            sign = 1 if is_opening else -1
            matched = F.filter(segments, lambda seg: seg["opens"] == is_opening)
            return transform(
                matched,
                lambda seg, rank: seg.withField(
                    "depth", sign * (2 * rank + 1 - seg["place"])
                ),
            )

        return sort_array(concat(compute_depths(True), compute_depths(False)))

    return let(
        transform(regexp_extract_all(text, lit(_SEGMENT), 0), parse_segment), add_depths
    )


def _is_valid_container(segments: Column) -> Column:
    """Check that the segments are well-formed: sorted by depth, they must be one placeholder, then flat containers."""

    def split_by_level(segment: Column) -> Column:
        def fragment_at(level: Column, text: Column) -> Column:
            return struct(
                level.alias("level"),
                segment["place"].alias("place"),
                text.alias("text"),
            )

        depth = segment["depth"]
        bracket = segment["bracket"]
        rest = segment["rest"]
        opening = array(
            fragment_at(depth - 1, lit(_PLACEHOLDER)),
            fragment_at(depth, concat(bracket, rest)),
        )
        return when(segment["opens"], opening).otherwise(
            array(fragment_at(depth + 1, bracket), fragment_at(depth, rest))
        )

    flattened = array_join(
        sort_array(flatten(transform(segments, split_by_level)))["text"], ""
    )
    return is_full_match(flattened, f"{_PLACEHOLDER}{_SPACE}(?:{_FLAT_CONTAINER})++")


def _as_json_string(value: Column) -> Column:
    quoted = btrim(to_json(array(replace(value, lit(_DELIMITER)))), lit("[]"))
    return when(value.startswith('"') | (value == "null"), value).otherwise(quoted)


def _quote_top_level_values(segments: Column, keys: Sequence[str]) -> Column:
    """Rebuild a well-formed object with non-null top-level values quoted, dropping keys too long to match `keys`."""

    def delimit_nested(seg: Column) -> Column:
        prefix = when(seg["opens"] & (seg["depth"] == 2), _DELIMITER)
        return concat_ws(
            "",
            prefix,
            seg["bracket"],
            when(~seg["opens"] & (seg["depth"] == 1), _DELIMITER),
            seg["rest"],
        )

    def format_member(key: Column, value: Column) -> Column:
        max_key_bytes = 2 + _ESCAPE_LENGTH * max(len(name.encode()) for name in keys)
        return when(
            octet_length(key) <= max_key_bytes,
            concat(key, lit(":"), _as_json_string(value)),
        )

    def extract_members(text: Column) -> Column:
        return zip_with(
            *[regexp_extract_all(text, lit(_MEMBER), group) for group in (1, 2)],
            format_member,
        )

    members = let(array_join(transform(segments, delimit_nested), ""), extract_members)
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _scan_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse an object with no limit on nesting depth or value length, as the fallback for `parse_object`."""

    def parse(segments: Column) -> Column:
        return when(
            _is_valid_container(segments),
            _from_json(_quote_top_level_values(segments, keys), keys),
        )

    return when(
        is_full_match(text, rf"{_SPACE}(?=\{{)(?:{_SEGMENT})++"),
        let(_split_segments(text), parse),
    )


def parse_object(payload: Column, keys: Sequence[str]) -> Column:
    """Parse top-level `keys` into a struct of strings, or null unless the payload is exactly one UTF-8 JSON object.

    Keys are case-sensitive, and the last occurrence of a duplicate key is used. Strings are decoded, other values
    keep their original JSON text, and missing keys and JSON nulls become null.
    """
    text = payload.cast("string")
    fast_path_result = when(
        is_full_match(text, _NO_REFORMATTED_VALUES), _parse_strict(text, keys)
    )
    return when(
        is_valid_utf8(text), coalesce(fast_path_result, _scan_object(text, keys))
    )

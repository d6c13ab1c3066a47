"""Parse schemaless JSON as VARIANT to distinguish between 1, "1", null and a missing key."""

from riskframe.functions.numeric import is_finite
from riskframe.functions.sql import literal

# Captures everything up to the next unquoted NaN or Infinity, then matches that token.
_NEXT_NON_FINITE = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?!I))*+)(?:NaN|-?Infinity)'
_JSON_OBJECT_START = r"\A\s*\{"


def non_finite_as_null(text: str) -> str:
    """Replace the unquoted NaN and Infinity tokens in Python-generated JSON with null."""
    replaced = f"regexp_replace({text}, {literal(_NEXT_NON_FINITE)}, '$1null')"
    return f"if(contains({text}, 'NaN') OR contains({text}, 'Infinity'), {replaced}, {text})"


def parse_object(text: str) -> str:
    """Parse a JSON object into a map, returning null for any other input.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array and followed by a sentinel keyed by the text's own hash, which trailing content cannot forge.
    """
    wrapped = f"""'[' || {text} || ',{{"' || md5({text}) || '":0}}]'"""
    elements = f"try_cast(try_parse_json({wrapped}) AS array<map<string, variant>>)"
    is_fully_parsed = f"size(parts) = 2 AND map_contains_key(parts[1], md5({text}))"
    parsed_object = f"transform(array({elements}), parts -> if({is_fully_parsed}, parts[0], NULL))[0]"
    return f"if({text} RLIKE {literal(_JSON_OBJECT_START)}, {parsed_object}, NULL)"


def members(variant: str) -> str:
    """Cast an object to a map from key to VARIANT, returning null for any other value."""
    return f"try_cast({variant} AS map<string, variant>)"


def member(variant: str, *keys: str) -> str:
    """Extract the value at the given key path, returning null if the path is missing."""
    return f"variant_get({variant}, {literal('.'.join(('$', *keys)))})"


def is_number(variant: str) -> str:
    """Check whether the value is an unquoted JSON number."""
    return f"(left(schema_of_variant({variant}), 6) IN ('BIGINT', 'DECIMA', 'DOUBLE'))"


def is_container(variant: str) -> str:
    """Check whether the value is an object or an array."""
    return f"endswith(schema_of_variant({variant}), '>')"


def as_number(variant: str) -> str:
    """Cast an unquoted JSON number to double, returning null for any other value."""
    return f"if({is_number(variant)}, try_cast({variant} AS double), NULL)"


def as_finite_number(variant: str) -> str:
    """Like ``as_number``, but also return null if the number overflows a double."""
    number = f"try_cast({variant} AS double)"
    return f"if({is_finite(number)} AND {is_number(variant)}, {number}, NULL)"


def as_text(variant: str) -> str:
    """Extract a JSON string, returning null for any other value."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"

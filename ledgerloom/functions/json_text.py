"""Strict JSON parsing.

Spark ignores trailing content after the first JSON value. To detect it, the input is parsed as the
first element of a two-element array and accepted only if the second element is the end sentinel.
The sentinel's name is random, so an input cannot close the array early and forge it.
"""

import secrets
from collections.abc import Mapping

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def parse_json_object(text: str, schema: Mapping[str, str]) -> str:
    """Parse selected JSON members into a struct; null unless the entire text is a single object.

    ``schema`` maps member names to Spark types. A ``string`` member accepts any JSON value as text,
    whereas a ``variant`` member preserves its JSON type for ``extract_json_value``.
    """
    fields = ", ".join(
        f"`{name}`: {dtype}"
        for name, dtype in {**schema, _END_SENTINEL: "string"}.items()
    )
    return _parse_complete_value(text, f"struct<{fields}>")


def extract_json_value(member: str, dtype: str = "string") -> str:
    """Extract a variant member as a ``string`` or ``boolean``; null if its JSON type differs."""
    return f"IF(schema_of_variant({member}) = '{dtype.upper()}', try_cast({member} AS {dtype}), NULL)"


def parse_json_members(text: str) -> str:
    """Parse all JSON members in order, including duplicates; null unless the text is one object.

    Each member has a ``name``, a JSON ``type`` and a ``value``, which is the content of a string or
    the JSON text of any other type. All strings are prefixed before parsing to distinguish the two
    cases.
    """
    prefixed = rf"""regexp_replace({text}, r'"((?:[^"\\]++|\\.)*+"?)', '"s$1')"""
    return f"""transform(map_entries({_parse_complete_value(prefixed, "map<string, string>")}), it -> struct(
        substring(it.key, 2) AS name,
        CASE left(nvl(it.value, 'n'), 1) WHEN 's' THEN 'string' WHEN '[' THEN 'array'
            WHEN '{{' THEN 'object' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN 'n' THEN 'null' ELSE 'number' END AS type,
        IF(startswith(it.value, 's'), substring(it.value, 2), it.value) AS value))"""


def _parse_complete_value(text: str, dtype: str) -> str:
    pair = f"""from_json(concat('[', {text}, ',{{"{_END_SENTINEL}":""}}]'), 'array<{dtype}>', {_STRICT_JSON_OPTIONS})"""
    return f"transform(array({pair}), pair -> IF(get(pair, 1).{_END_SENTINEL} = '', pair[0], NULL))[0]"

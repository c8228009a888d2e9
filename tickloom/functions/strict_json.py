"""Strict JSON parsing that rejects trailing content and does not coerce values to strings.

Spark coerces any JSON value to text when the schema field is a string. To distinguish ``"1"`` from
``1``, every string in the document is prefixed with a marker character before parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The marker is unambiguous because no JSON value starts with this character.
STRING_MARKER = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of marked values, or null unless ``text`` is one JSON object.

    Spark returns partial results for malformed JSON, which is detected through the corrupt-record
    field. It also ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel holding the text's own hash, which trailing
    content cannot forge. For duplicate keys, the last value is used.
    """
    entry_schema = ", ".join(
        [*(f"{STRING_MARKER}{name} string" for name in fields), "closing string"]
    )
    marked = F.regexp_replace(text, _STRING_PATTERN, f'"{STRING_MARKER}$1')
    digest = F.sha2(text, 256)
    wrapped = F.concat(
        F.lit('{"entries":['), marked, F.lit(',{"closing":"'), digest, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        f"entries array<struct<{entry_schema}>>, corrupt string",
        STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(envelope: Column) -> Column:
        payload, sentinel = (F.get(envelope["entries"], index) for index in (0, 1))
        is_valid = (
            envelope["corrupt"].isNull()
            & payload.isNotNull()
            & (sentinel["closing"] == digest)
        )
        return F.when(
            is_valid,
            F.struct(*(payload[STRING_MARKER + name].alias(name) for name in fields)),
        )

    # Bind the result to a lambda argument so the text is parsed once, not once per reference.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def json_string(value: Column) -> Column:
    """Strip the marker from a marked JSON string, returning null for any other value."""
    return F.when(value.startswith(STRING_MARKER), F.substr(value, F.lit(2)))


def parse_json_string_lists(value: Column) -> Column:
    """Parse a marked value as an array of string arrays, with null for any type mismatch."""
    return F.transform(
        _parse_json_list(value),
        lambda entry: F.transform(_parse_json_list(entry), json_string),
    )


def _parse_json_list(value: Column) -> Column:
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))

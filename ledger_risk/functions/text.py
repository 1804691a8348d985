"""Text matching and strict JSON parsing."""

import operator
import secrets
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    lower,
    map_keys,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_SENTINELS = [secrets.token_hex(16) for _ in range(2)]


def is_missing(text: Column) -> Column:
    """Return whether the text is null or empty. Whitespace does not count as missing."""
    return text.isNull() | (text == "")


def lower_or_empty(text: Column | str) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of the keywords as a substring."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def parse_strict_json(
    text: Column, data_type: str, fallback_type: str | None = None
) -> Column:
    """Parse text that is exactly one JSON value of `data_type`, returning null otherwise.

    `from_json` alone ignores trailing content and returns partial results for malformed input. To
    detect both, the text is parsed inside an envelope, between two random sentinel keys. They are
    parsed as adjacent keys only if the text is complete and has no trailing content.

    If a more permissive `fallback_type` is given, the text only has to match that type, and fields
    that do not match `data_type` are null. Only those texts and malformed ones are parsed twice.
    """
    start_key, end_key = _SENTINELS
    envelope = from_json(
        concat(
            lit(f'{{"sealed":{{"{start_key}":['), text, lit(f'],"{end_key}":null}}}}')
        ),
        f"sealed map<string, array<{data_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["sealed"][start_key]
        matches_schema = parsed["corrupt"].isNull()
        if fallback_type:
            matches_schema |= parse_strict_json(text, fallback_type).isNotNull()
        sentinels_intact = map_keys(parsed["sealed"]) == lit(_SENTINELS)
        return when(sentinels_intact & (size(values) == 1) & matches_schema, values[0])

    # Bind the envelope to a lambda variable so it is parsed once, however often `unwrap` uses it.
    return transform(array(envelope), unwrap)[0]


def is_array_of_objects(elements: Column) -> Column:
    """Return whether a parsed array of structs is non-null and has no null elements."""
    return elements.isNotNull() & forall(elements, lambda element: element.isNotNull())

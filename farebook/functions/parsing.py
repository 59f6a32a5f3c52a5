"""Split CSV lines into fields and cast them to typed values without failing on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Canonical format of each type, ordered from the narrowest type to the widest.
STRICT_PATTERNS = {
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Formats that parse unambiguously. A plain Spark cast would also accept '2024' as a date.
_PARSEABLE_PATTERNS = {
    **STRICT_PATTERNS,
    "int": r"[-+]?[0-9]+",
    "bigint": r"[-+]?[0-9]+",
    "double": r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
}

# Possessive quantifiers keep very long fields from overflowing the regex engine's stack.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_FIELD = rf'\A"({_INSIDE_QUOTES})"?'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, handling quoted fields and doubled-quote escapes.

    ``from_csv`` needs a fixed column count and cannot distinguish missing fields from empty ones,
    so it cannot handle varying headers. An unterminated quote extends to the end of the line.
    """

    def unquote(field: Column) -> Column:
        value = F.replace(
            F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), value).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse(text: Column, dtype: str) -> Column:
    """Cast text to the Spark type ``dtype`` without trimming; null if it is empty or malformed."""
    if dtype in _PARSEABLE_PATTERNS:
        return F.when(
            _matches_pattern(text, _PARSEABLE_PATTERNS[dtype]), text.try_cast(dtype)
        )
    return F.when(text != "", text.try_cast(dtype))


def matches_strict_format(text: Column, dtype: str) -> Column:
    """Check whether text matches the strict pattern for ``dtype`` and casts to a valid value."""
    return (
        _matches_pattern(text, STRICT_PATTERNS[dtype])
        & text.try_cast(dtype).isNotNull()
    )


def narrowest_type(text: Column) -> Column:
    """Infer the type name of text: the first valid match in ``STRICT_PATTERNS``, else 'string'."""
    # Fast path: every strict format starts with a minus sign or digit, which rules out most text.
    inferred_type = F.when(~F.ascii(text).between(ord("-"), ord("9")), "string")
    for dtype in STRICT_PATTERNS:
        inferred_type = inferred_type.when(matches_strict_format(text, dtype), dtype)
    return inferred_type.otherwise("string")


def is_zero_padded(text: Column) -> Column:
    """Check whether text is all digits and would lose leading zeros in a numeric cast."""
    return text.startswith("0") & _matches_pattern(text, "0[0-9]+")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")

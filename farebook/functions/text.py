"""String normalization for lenient matching. The rest of the library compares strings exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or contains only spaces; null for null input."""
    return F.trim(text) == ""


def trim_lower(text: Column | str) -> Column:
    """Trim surrounding spaces and convert text to lowercase."""
    return F.lower(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, then apply Unicode NFC normalization.

    Spark has no built-in NFC function, but bundles the ICU library for its collations. ASCII text
    is already normalized, so it skips the ICU call.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    compatibility_mode = F.lit(False)
    nfc_text = F.java_method(
        normalizer, F.lit("compose"), trim_lower(text), compatibility_mode
    )
    return F.when(F.octet_length(text) > F.length(text), nfc_text).otherwise(
        trim_lower(text)
    )


def normalize_code(code: Column | str) -> Column:
    """Strip surrounding spaces and leading zeros from a code, as a numeric round trip would.

    Returns null if the result is empty.
    """
    return F.nullif(F.regexp_replace(F.trim(code), "^0+", ""), F.lit(""))

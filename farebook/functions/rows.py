"""Row-level expressions over multiple columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "||"


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (F.isnull(name) for name in columns), F.lit(False))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.array_compact(labels)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def content_hash(attributes: Sequence[str]) -> Column:
    """Compute the SHA-256 hex digest of the non-null attributes concatenated with ``||``.

    The hash is published for downstream consumers but not used for change detection, because
    different attribute values can concatenate to the same string.
    """
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *attributes), 256)


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the column values and their null flags."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum."""
    return F.sum(row_hash(columns).cast("decimal(38,0)"))

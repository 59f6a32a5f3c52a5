"""Split rows into valid and rejected sets. Every row belongs to exactly one of them."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.rows import any_null, matching_labels, concat_matching_labels


class Split(NamedTuple):
    """Validation result: the valid rows, unchanged, and the rejected rows with a reason."""

    valid: DataFrame
    rejected: DataFrame


class SplitCounts(NamedTuple):
    """Counts of valid and rejected rows."""

    valid: int
    rejected: int


def split_required(df: DataFrame, required: Sequence[str]) -> Split:
    """Reject rows with nulls in required columns, listing the columns in ``missing_columns``."""
    has_nulls = any_null(required)
    missing = concat_matching_labels({name: F.isnull(name) for name in required})
    return Split(
        df.filter(~has_nulls),
        df.filter(has_nulls).withColumn("missing_columns", missing),
    )


def count_required(df: DataFrame, required: Sequence[str]) -> SplitCounts:
    """Count the rows that ``split_required`` would accept and reject, in a single pass."""
    has_nulls = any_null(required)
    return SplitCounts(*df.agg(F.count_if(~has_nulls), F.count_if(has_nulls)).first())


def split_by_rules(df: DataFrame, violations: Mapping[str, Column]) -> Split:
    """Reject rows that violate any rule, listing the rule names in the ``broken_rules`` array."""
    has_violation = F.coalesce(reduce(or_, violations.values()), F.lit(False))
    return Split(
        df.filter(~has_violation),
        df.filter(has_violation).withColumn(
            "broken_rules", matching_labels(violations)
        ),
    )

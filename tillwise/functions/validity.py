"""Validation rules for purchase lines. Every predicate evaluates to true or false, never null."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, trim, when


def has_text(value: Column) -> Column:
    """Check that a value is not null, empty or all spaces. Tabs and non-breaking spaces count as text."""
    return value.isNotNull() & (trim(value) != "")


def is_positive(value: Column) -> Column:
    """Check that a value is greater than zero. Spark orders NaN above every number, so it is excluded explicitly."""
    return value.isNotNull() & (value > 0) & ~isnan(value)


# Validation check for each column, in the order applied for reporting and quarantining.
LINE_CHECKS = {
    "transaction_id": has_text,
    "product_name": has_text,
    "quantity": is_positive,
    "price": is_positive,
}


def passes(column: str) -> Column:
    """Apply the ``LINE_CHECKS`` predicate for the given column."""
    return LINE_CHECKS[column](col(column))


def is_valid_line() -> Column:
    """Return whether a line passes every validation check."""
    return reduce(operator.and_, map(passes, LINE_CHECKS))


def rejection_reason() -> Column:
    """Return the name of the first column that fails validation, or null for a valid line."""
    return coalesce(*(when(~passes(column), column) for column in LINE_CHECKS))

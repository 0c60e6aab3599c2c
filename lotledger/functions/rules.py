"""Ordered validation rules, where the first failing rule determines the message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column | str, Column | str] | Column


def first_failure_message(*rules: Rule) -> Column:
    """Return the message of the first failing rule, or null if all pass.

    A rule is either a ``(condition, message)`` pair or a column that already holds a message or null.
    The condition is a column or SQL expression that is true on failure; a null condition passes.
    """
    return F.coalesce(
        *[
            _message_on_failure(*rule) if isinstance(rule, tuple) else rule
            for rule in rules
        ]
    )


def _message_on_failure(condition: Column | str, message: Column | str) -> Column:
    return F.when(
        F.expr(condition) if isinstance(condition, str) else condition, message
    )


def offending_value_rule(prefix: str, invalid_value: Column | str) -> Column:
    """Build a rule that fails when ``invalid_value`` is not null, with the value appended to ``prefix``."""
    return F.concat(F.lit(prefix), invalid_value)

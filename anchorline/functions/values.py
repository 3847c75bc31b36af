"""Scalar SQL expression builders for measures, codes and text."""

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

Scalar = str | int | float | datetime


def literal(value: Scalar) -> str:
    """Format a Python value as a Spark SQL literal. Floats are typed as doubles rather than decimals."""
    if isinstance(value, str):
        # Also escape the opening brace to prevent Spark's variable substitution on text such as ${name}.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    return str(value)


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build a predicate that is true when ``value`` exactly matches one of ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "FALSE"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``."""
    return (
        " OR ".join(f"({condition})" for condition in dict.fromkeys(conditions))
        or "FALSE"
    )


def flag(condition: str) -> str:
    """Return 1 when ``condition`` is true, and 0 when it is false or null."""
    return f"IF({condition}, 1, 0)"


def value_if(condition: str, value: str) -> str:
    """Return ``value`` when ``condition`` is true, else null."""
    return f"IF({condition}, {value}, NULL)"


def mask_range(
    value: str, low: float | None = None, high: float | None = None, closed: bool = True
) -> str:
    """Replace an out-of-range ``value`` with null, so that the row's other measures are preserved."""
    comparison = "<=" if closed else "<"
    conditions = [] if low is None else [f"{literal(low)} {comparison} {value}"]
    if high is not None:
        conditions.append(f"{value} {comparison} {literal(high)}")
    return value_if(" AND ".join(conditions), value) if conditions else value


def finite_or_null(value: str) -> str:
    """Replace NaN and positive or negative infinity with null."""
    return mask_range(value, -math.inf, math.inf, closed=False)


def mentions(text: str, keyword: str) -> str:
    """Build a predicate that is true when ``text`` contains ``keyword``, ignoring case for ASCII letters only."""

    def ascii_lower(expression: str) -> str:
        return f"translate({expression}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

    return f"contains({ascii_lower(text)}, {ascii_lower(literal(keyword))})"


def ratio(numerator: str, *divisors: str) -> str:
    """Divide ``numerator`` by each divisor in turn, returning null if any divisor is zero."""
    for divisor in divisors:
        numerator = f"try_divide({numerator}, {divisor})"
    return numerator


def sum_of(terms: Sequence[str]) -> str:
    """Sum one or more expressions as a balanced tree, which keeps query planning fast with hundreds of terms."""
    mid = len(terms) // 2
    return (
        f"({sum_of(terms[:mid])} + {sum_of(terms[mid:])})" if mid else f"({terms[0]})"
    )


def log_bucket(value: str) -> str:
    """Return a log-scale bucket index that is non-decreasing in ``value``, with 4,096 buckets per factor of e."""
    return f"(signum({value}) * floor(log1p(abs({value})) * 4096))"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its name, for use in a select list."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]

"""Declarative aggregate definitions, shared by joins, running totals, partial aggregation and streaming."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from anchorline.functions.values import (
    Scalar,
    any_of,
    flag,
    literal,
    mentions,
    value_if,
)


@dataclass(frozen=True)
class Aggregate:
    """Applies ``function`` to non-null ``value`` in rows matching ``condition``, falling back to ``default``."""

    function: str
    value: str
    condition: str | None = None
    default: Scalar | None = None

    def where(self, condition: str) -> "Aggregate":
        """Return a copy of this aggregate that also filters on ``condition``."""
        return replace(
            self,
            condition=(
                f"({self.condition}) AND ({condition})" if self.condition else condition
            ),
        )

    @property
    def input(self) -> str:
        """The per-row input expression, which is null for rows that are filtered out."""
        return value_if(self.condition, self.value) if self.condition else self.value

    def of(self, input_expr: str) -> str:
        """Return the SQL that applies this aggregate to a precomputed input expression."""
        if self.function == "count_distinct":
            return f"count(DISTINCT {input_expr})"
        return self.with_default(f"{self.function}({input_expr})")

    def with_default(self, expression: str) -> str:
        """Coalesce ``expression`` with the default value, if one is set."""
        return (
            expression
            if self.default is None
            else f"coalesce({expression}, {literal(self.default)})"
        )


Aggregates = Mapping[str, Aggregate]


def mean(value: str) -> Aggregate:
    """Build an arithmetic mean aggregate (not time-weighted)."""
    return Aggregate("avg", value)


def deviation(value: str) -> Aggregate:
    """Build a sample standard deviation aggregate, which is null with fewer than two values."""
    return Aggregate("stddev_samp", value)


def total(value: str, default: Scalar | None = None) -> Aggregate:
    """Build a sum aggregate."""
    return Aggregate("sum", value, default=default)


def lowest(value: str) -> Aggregate:
    """Build a min aggregate. Use a timestamp to get the earliest event, or a struct to get the top-ranked row."""
    return Aggregate("min", value)


def highest(value: str, default: Scalar | None = None) -> Aggregate:
    """Build a max aggregate."""
    return Aggregate("max", value, default=default)


def count(value: str = "1") -> Aggregate:
    """Build a count of rows, or of non-null values if ``value`` is given."""
    return Aggregate("count", value)


def distinct_count(value: str) -> Aggregate:
    """Build an exact count of distinct non-null values."""
    return Aggregate("count_distinct", value)


def exists_flag(condition: str) -> Aggregate:
    """Build a flag that is 1 if any row matches ``condition``, else 0."""
    return highest("1", default=0).where(condition)


def outcome_counts(success_col: str, passed: str, failed: str) -> dict[str, Aggregate]:
    """Build success and failure counts for a 0/1 column, ignoring nulls."""
    return {
        passed: total(success_col, default=0),
        failed: total(f"1L - {success_col}", default=0),
    }


def category_totals(
    category_col: str, amount_col: str, categories: Mapping[str, Scalar]
) -> dict[str, Aggregate]:
    """Build a sum of ``amount_col`` for each listed value of ``category_col``, defaulting to 0."""
    return {
        name: total(amount_col, default=0.0).where(f"{category_col} = {literal(value)}")
        for name, value in categories.items()
    }


def keyword_flags(text_col: str, keywords: Mapping[str, str]) -> dict[str, Aggregate]:
    """Build a 0/1 flag per keyword for whether any row's ``text_col`` contains it (ASCII case-insensitive)."""
    return {
        name: highest(flag(mentions(text_col, keyword)), default=0)
        for name, keyword in keywords.items()
    }


def with_filter(aggregates: Aggregates, condition: str) -> dict[str, Aggregate]:
    """Restrict each aggregate to the rows matching ``condition``."""
    return {name: aggregate.where(condition) for name, aggregate in aggregates.items()}


def select_aggregates(aggregates: Aggregates, *names: str) -> dict[str, Aggregate]:
    """Return the named aggregates in the order given."""
    return {name: aggregates[name] for name in names}


def build_pushdown_filter(aggregates: Aggregates) -> str:
    """Build a predicate that keeps every row any aggregate reads and can be pushed down to the scan."""
    return any_of(aggregate.condition or "TRUE" for aggregate in aggregates.values())


def as_columns(aggregates: Aggregates) -> list[Column]:
    """Convert the aggregates to aliased columns for ``groupBy(...).agg``."""
    return [
        expr(f"{aggregate.of(aggregate.input)} AS `{name}`")
        for name, aggregate in aggregates.items()
    ]


# Partial aggregate kind -> (merge function, per-row input template).
_PARTIAL_AGGREGATES = {
    "sum": ("sum", "{}"),
    "count": ("sum", "IF(({}) IS NULL, NULL, 1L)"),
    "min": ("min", "{}"),
    "max": ("max", "{}"),
}
# Aggregate function -> final expression over its partial aggregates. Standard deviation is omitted because raw sums
# of squares suffer from catastrophic cancellation.
_FINAL_EXPRESSIONS = {
    "sum": "{sum}",
    "min": "{min}",
    "max": "{max}",
    "count": "coalesce({count}, 0)",
    "avg": "{sum} / {count}",
}


def can_decompose(aggregates: Aggregates) -> bool:
    """Return whether :func:`decompose` supports all of the aggregates."""
    return all(
        aggregate.function in _FINAL_EXPRESSIONS for aggregate in aggregates.values()
    )


def decompose(aggregates: Aggregates) -> tuple[dict[str, Aggregate], dict[str, str]]:
    """Split aggregates into partial aggregates that merge in any order, and the SQL expressions that finalize them.

    Every partial aggregate is a sum, min or max, so the same function also merges its partial results.
    """
    partials, final_exprs = {}, {}
    for name, aggregate in aggregates.items():
        if aggregate.function not in _FINAL_EXPRESSIONS:
            raise ValueError(
                f"{name}: {aggregate.function} cannot be merged from partial results"
            )
        final_template = _FINAL_EXPRESSIONS[aggregate.function]
        columns = {
            kind: f"{name}_{kind}"
            for kind in _PARTIAL_AGGREGATES
            if f"{{{kind}}}" in final_template
        }
        for kind, column in columns.items():
            function, input_template = _PARTIAL_AGGREGATES[kind]
            partials[column] = Aggregate(
                function, input_template.format(aggregate.value), aggregate.condition
            )
        final_exprs[name] = aggregate.with_default(final_template.format(**columns))
    return partials, final_exprs


def build_merge_aggregates(partials: Aggregates) -> dict[str, Aggregate]:
    """Build the aggregates that merge partial results stored in columns named after the keys of ``partials``."""
    return {
        name: Aggregate(partial.function, name) for name, partial in partials.items()
    }

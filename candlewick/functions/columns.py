"""General helpers for building columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns of a ``select`` in a generator to block predicate pushdown.

    Catalyst pushes a filter through a plain projection by inlining the projected expression into
    every predicate, which would parse the same JSON once per predicate. A generator prevents this.
    """
    return F.inline(F.array(F.struct(*alias_columns(**columns))))


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this pushes down to Parquet scans."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def array_size_or_zero(column: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(column), F.lit(0))


def collect_sorted_structs(*fields: Column | str, ascending: bool = True) -> Column:
    """Aggregate a group into an array of structs, sorted by the fields from left to right."""
    return F.sort_array(F.collect_list(F.struct(*fields)), asc=ascending)

"""Expression helpers shared by the other column functions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column or a SQL expression string, such as a column name. Labels and other caller-supplied text
# are always bound as literals, never interpolated into SQL.
Expr = Column | str

# Converts a string column to a typed column.
Parser = Callable[[Expr], Column]


def as_column(expr: Expr) -> Column:
    """Parse a SQL expression string, or return an existing Column unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def alias_expr(expr: Expr, name: str) -> Column:
    """Alias the expression as ``name``."""
    return (
        F.expr(f"{expr} AS {quote_identifier(name)}")
        if isinstance(expr, str)
        else expr.alias(name)
    )


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, including names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value for the first true condition, or ``default``. Non-Column values are treated as literals."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    if case_expr is None:
        return F.lit(default)
    return case_expr if default is None else case_expr.otherwise(default)


def map_labels(
    expr: Expr, labels: Mapping[object, object], default: object = None
) -> Column:
    """Look up a value in ``labels``, returning ``default`` for null and unmapped values."""
    value = as_column(expr)
    return case_when(((value == key, label) for key, label in labels.items()), default)

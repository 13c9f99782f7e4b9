"""Sums, rounding and comparisons whose results do not depend on partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.expressions import Expr, as_column

# Absolute and relative tolerances below which a difference is treated as floating-point error.
_ABSOLUTE_EPSILON = 1e-9
_RELATIVE_EPSILON = 2.0**-51

_DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_PLAIN_NUMBER_PATTERN = r"^-?\d++(?:[.,]\d++)?\z"
_GROUPED_NUMBER_PATTERN = r"^-?\d++(?:[.,]\d++)++\z"


def exact_sum(amount: str, default: float | None = None) -> Column:
    """Sum doubles without the accumulated error that can make a total round to the wrong cent.

    Whole millionths are summed as integers, which doubles represent exactly up to nine billion units,
    and the remainders are summed separately. This matches a decimal sum at the speed of a double
    sum. Like ``sum``, it ignores nulls. Return ``default`` if there are no non-null values.
    """
    micros = f"rint(({amount}) * 1e6)"
    total = f"sum({micros}) / 1e6 + sum(({amount}) - {micros} / 1e6)"
    return F.expr(total if default is None else f"coalesce({total}, {float(default)}D)")


def remove_float_noise(value: Expr) -> Column:
    """Round off floating-point error so that a value at a threshold compares equal to it."""
    scale = float(round(1 / _ABSOLUTE_EPSILON))
    return _round_and_unscale(as_column(value) * scale, scale)


def round_half_up(value: Expr, places: int = 0) -> Column:
    """Round with ties away from zero, as in accounting.

    The value is first shifted away from zero by an epsilon, because a tie such as 1.005 is stored
    slightly below its decimal value. Spark's ``round`` would create a decimal object for every row.
    """
    value, scale = as_column(value), float(10**places)
    return _round_and_unscale(
        value * (scale * (1 + _RELATIVE_EPSILON)) + F.signum(value) * _ABSOLUTE_EPSILON,
        scale,
    )


def half_ceiling(value: Expr, places: int = 0) -> Column:
    """Round with ties towards positive infinity to match the spreadsheet feeds: -2.5 rounds to -2."""
    scale = float(10**places)
    scaled = as_column(value) * scale
    return _round_and_unscale(
        scaled + (F.abs(scaled) * _RELATIVE_EPSILON + _ABSOLUTE_EPSILON), scale
    )


def _round_and_unscale(scaled: Column, scale: float) -> Column:
    """Round to the nearest integer and divide by ``scale``. Adding zero normalizes -0.0 to 0.0."""
    return F.rint(scaled) / scale + 0.0


def whole(value: Expr) -> Column:
    """Round a fractional count to a bigint. A cast alone would truncate."""
    return round_half_up(value).cast("bigint")


def percent(
    part: str, total: str, places: int | None = None, default: float | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, or ``default`` if the total is zero or either is null."""
    value = F.expr(f"try_divide(100D * ({part}), {total})")
    if places is not None:
        value = round_half_up(value, places)
    return value if default is None else F.ifnull(value, F.lit(float(default)))


def rate_exceeds_baseline(
    rate: tuple[str, str], baseline: tuple[str, str], points: float
) -> Column:
    """Check whether ``rate`` is at least ``points`` percentage points above ``baseline``.

    Each rate is a (part, total) pair of count columns; a baseline with a zero or null total is 0%.
    The fractions are cross-multiplied as decimals, so 20% is exactly five points above 15%.
    """
    part, total = (f"CAST({count} AS DECIMAL(16, 0))" for count in rate)
    base_part = f"CAST(IF({baseline[1]} > 0, {baseline[0]}, 0) AS DECIMAL(16, 0))"
    base_total = f"CAST(greatest({baseline[1]}, 1) AS DECIMAL(16, 0))"
    return F.expr(
        f"100 * ({part} * {base_total} - {base_part} * {total}) >= {points} * {total} * {base_total}"
    )


def within_tolerance(value: str, control: str, tolerance: float) -> Column:
    """Check whether ``value`` is within a relative tolerance of ``control``; false if either is null."""
    excess = remove_float_noise(
        f"abs({value} - {control}) - {float(tolerance)}D * abs({control})"
    )
    return F.ifnull(excess <= 0, F.lit(False))


def parse_number(text: Expr) -> Column:
    """Parse a number in decimal or scientific notation, returning null if invalid.

    Spark's cast alone would also accept ``NaN``, ``Infinity`` and ``12d``, and turn ``1e999`` into infinity.
    """
    number = F.regexp_extract(as_column(text), _DECIMAL_NUMBER_PATTERN, 0)
    return _finite_or_null(F.nullif(number, F.lit("")).try_cast("double"))


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)


def parse_typed_number(text: Expr) -> Column:
    """Parse a manually entered number whose last separator is the decimal mark, returning null if invalid.

    ``1.293,71`` and ``1,293.71`` parse to the same value.
    """
    text = as_column(text)
    ungrouped = F.regexp_replace(text, r"[.,](?=\d+[.,])", "")
    number = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_GROUPED_NUMBER_PATTERN), ungrouped
    )
    return _finite_or_null(F.replace(number, F.lit(","), F.lit(".")).try_cast("double"))


def parse_count(text: Expr) -> Column:
    """Parse an integer, returning 0 for null or invalid input."""
    text = as_column(text)
    return F.ifnull(F.when(text.rlike(r"^-?\d+\z"), text.try_cast("bigint")), F.lit(0))

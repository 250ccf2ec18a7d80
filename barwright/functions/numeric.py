"""Arithmetic on prices that behaves the same with and without ANSI mode.

Every operand is a column name or a SQL expression.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INFINITY = "double('inf')"

# Multiplier that splits a double into high and low parts with exact products (Dekker, 1971).
_SPLITTER = 2**27 + 1


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single call, regardless of its length."""
    return expr(f"array({', '.join(f'{float(value)!r}d' for value in values)})")


def finite_or_null(value: str) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return expr(f"if(abs(double({value})) < {_INFINITY}, double({value}), null)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide, returning infinity with the sign of x for x/0 and null for 0/0.

    A rebound from a zero price is the largest possible jump, so it must not become null.
    """
    return expr(_safe_divide_sql(numerator, denominator))


def change(new: str, old: str) -> Column:
    """Compute the simple return from ``old`` to ``new``."""
    return expr(f"{_safe_divide_sql(new, old)} - 1")


def relative_difference(left: str, right: str) -> Column:
    """Return the absolute difference divided by the mean magnitude, always between 0 and 2."""
    return expr(
        f"try_divide(2 * abs(({left}) - ({right})), abs({left}) + abs({right}))"
    )


def to_ticks(value: str, decimals: int) -> Column:
    """Convert the value to a whole number of ``10 ** -decimals`` ticks, rounding half to even."""
    return expr(f"rint(({value}) * 1e{decimals})")


def from_ticks(ticks: str, decimals: int) -> Column:
    """Round to a whole number of ticks and convert to an amount. Never returns negative zero."""
    return expr(f"rint({ticks}) / 1e{decimals} + 0d")


def round_scaled(value: str, decimals: int) -> Column:
    """Scale, round half to even and scale back, as NumPy does: 2.675 becomes 2.68."""
    return from_ticks(f"({value}) * 1e{decimals}", decimals)


def round_columns(decimals: int, *names: str) -> list[Column]:
    """Apply :func:`round_scaled` to each named column, preserving its name."""
    return [round_scaled(name, decimals).alias(name) for name in names]


def round_exact(value: str, decimals: int) -> Column:
    """Round the double's exact binary value, as Python does: 2.675 (really 2.67499...) gives 2.67.

    This differs from :func:`round_scaled` only when the scaled value is an exact tie. The sign of
    the floating-point error introduced by scaling then determines the rounding direction.
    """
    operand, scale = f"({value})", f"1e{decimals}"
    scaled = f"({operand} * {scale})"
    split_product = f"({operand} * {_SPLITTER})"
    high = f"({split_product} - ({split_product} - {operand}))"
    error = f"({high} * {scale} - {scaled}) + ({operand} - {high}) * {scale}"
    tie_break = f"if(abs({scaled} - rint({scaled})) = 0.5d, signum({error}) / 2, 0d)"
    return expr(
        f"if(abs({scaled}) < {2**53}, rint({scaled} + {tie_break}) / {scale} + 0d, {operand})"
    )


def _safe_divide_sql(dividend: str, divisor: str) -> str:
    return f"if(({divisor}) = 0, nanvl(({dividend}) * {_INFINITY}, null), try_divide({dividend}, {divisor}))"

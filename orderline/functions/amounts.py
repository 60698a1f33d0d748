"""Parse and aggregate monetary amounts.

Summing doubles directly depends on task completion order, while summing high-precision decimals
is several times slower and overflows on very large values. Each amount is therefore split into
whole cents and a remainder that is normally zero. Integers sum exactly as doubles, in any
order, as long as the total is small enough to be represented to the cent.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, trim, when

from orderline.functions.text import as_column, full_match

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Amounts this large go entirely into the remainder so that the cents sum does not lose precision.
_LARGE_AMOUNT_THRESHOLD = 1e13


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null. Relies on infinity times zero being NaN."""
    amount = as_column(amount)
    return nanvl(amount + amount * 0, lit(None))


def parse_amount_strict(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign and exponent; return null if invalid."""
    text = as_column(text)
    return finite_or_null(
        when(full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))
    )


def parse_amount(text: Column | str) -> Column:
    """Trim surrounding spaces, then parse with :func:`parse_amount_strict`."""
    return parse_amount_strict(trim(text))


def to_cents(amount: Column | str) -> Column:
    """Convert a finite amount to whole cents, or 0 if it reaches the large-amount threshold."""
    amount = as_column(amount)
    magnitude = F.abs(amount)
    return when(magnitude < _LARGE_AMOUNT_THRESHOLD, rint(amount * 100)).when(
        magnitude < float("inf"), 0.0
    )


def subcent_remainder(amount: Column | str) -> Column:
    """Return the part of a finite amount not captured by :func:`to_cents`."""
    return as_column(amount) - to_cents(amount) / 100


def amount_from_parts(cents_sum: Column | str, remainder_sum: Column | str) -> Column:
    """Combine sums of :func:`to_cents` and :func:`subcent_remainder` into a two-decimal amount.

    Ties round away from zero. The remainder is rounded first so float error cannot affect ties.
    """
    cents_sum = as_column(cents_sum)
    remainder_sum = as_column(remainder_sum)
    total_cents = cents_sum + rint(remainder_sum * 1e8) / 1e6
    return (
        when(remainder_sum == 0, cents_sum / 100)
        .when(
            F.abs(remainder_sum) < _LARGE_AMOUNT_THRESHOLD, F.round(total_cents) / 100
        )
        .otherwise(F.round(cents_sum / 100 + remainder_sum, 2))
    )


def rounded(amount: Column | str) -> Column:
    """Round a finite amount to two decimal places, with ties away from zero."""
    return amount_from_parts(to_cents(amount), subcent_remainder(amount))


def _sum_parts(amount: Column | str) -> tuple[Column, Column]:
    return F.sum(to_cents(amount)), F.sum(subcent_remainder(amount))


def subtotal(amount: Column | str) -> Column:
    """Sum the finite amounts without rounding, for use in further aggregation."""
    cents_sum, remainder_sum = _sum_parts(amount)
    return cents_sum / 100 + remainder_sum


def total(amount: Column | str) -> Column:
    """Return the rounded sum of the finite amounts, or null if there are none."""
    return amount_from_parts(*_sum_parts(amount))


def total_over(amount: Column | str, window: WindowSpec) -> Column:
    """Compute :func:`total` over a window."""
    return amount_from_parts(*[part.over(window) for part in _sum_parts(amount)])


def total_or_zero(amount: Column | str) -> Column:
    """Compute :func:`total`, defaulting to 0 if there are no finite amounts."""
    return coalesce(total(amount), lit(0.0))

"""Sums, means and percentages of monetary amounts stored as doubles.

A floating-point sum depends on row order. To avoid this, each amount is split into whole cents,
which doubles add exactly up to 2**53, and a remainder that is zero for ordinary amounts. Totals are
therefore exact and deterministic at the speed of double arithmetic. Amounts with extra decimals or very
large values are still included in full, whereas a cast to decimal would lose precision or overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tillflow.functions.values import finite_or_null_sql

_MAX_CENTS_CONVERTIBLE_AMOUNT = "1e13D"


def money_sum_or_null(amount: str) -> Column:
    """Aggregate function: return the sum of the finite amounts, or null if there are none."""
    cents, remainder = _cents_and_remainder(amount)
    return expr(f"sum({cents}) / 100 + sum({remainder})")


def money_sum(amount: str) -> Column:
    """Aggregate function: return the sum of the finite amounts, or 0 if there are none."""
    return coalesce(money_sum_or_null(amount), lit(0.0))


def money_mean(amount: str) -> Column:
    """Aggregate function: return the mean of the finite amounts, or null if there are none.

    Mathematically equal means compare equal as doubles.
    """
    cents, remainder = _cents_and_remainder(amount)
    count = f"nullif(count({remainder}), 0)"
    return expr(f"sum({cents}) / (100 * {count}) + sum({remainder}) / {count}")


def _cents_and_remainder(amount: str) -> tuple[str, str]:
    cents = f"IF(abs({amount}) < {_MAX_CENTS_CONVERTIBLE_AMOUNT}, rint(({amount}) * 100), 0)"
    return cents, f"{finite_or_null_sql(amount)} - {cents} / 100"


def percent_of_total(amount: str, total: str) -> Column:
    """Return ``amount`` as a percentage of ``total``, or null if ``total`` rounds to 0.00."""
    return expr(
        f"CASE WHEN abs({total}) >= 0.005D THEN 100 * ({amount}) / ({total}) END"
    )


def percent_label(percent: str) -> Column:
    """Format a percentage like ``62.5%``, rounding half to even. Negative values keep their sign even at 0.0."""
    return expr(
        f"concat(IF({percent} < 0, '-', ''), format_number(abs({percent}), '0.0'), '%')"
    )

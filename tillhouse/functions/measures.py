"""Business measures shared across jobs. Monetary values stay decimal until the final output."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAID_PERCENT = "(100 - discount_pct)"


def net_amount() -> Column:
    """Return the exact, unrounded sale amount after discount."""
    return F.expr(_price_share_sql(_PAID_PERCENT))


def total_net_amount() -> Column:
    """Return an aggregate for the exact sum of `net_amount`, or 0 if there are no values."""
    return _sum_price_share(_PAID_PERCENT)


def total_discount() -> Column:
    """Return an aggregate for the exact sum of discount amounts."""
    return _sum_price_share("discount_pct")


def available_units() -> Column:
    """Return a stock snapshot's sellable units: on hand minus reserved."""
    return F.expr("CAST(on_hand AS BIGINT) - reserved")


def is_out_of_stock() -> Column:
    return available_units() <= 0


def is_accepted_return() -> Column:
    """Check that a return wasn't rejected. A null status means it is still open, which counts as accepted."""
    return F.expr("status IS DISTINCT FROM 'rejected'")


def sales_totals() -> list[Column]:
    """Return the standard sales aggregates: sale_count, units and exact revenue."""
    return [
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        total_net_amount().alias("revenue"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and coalescing null sums to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def month_of(day: Column | str) -> Column:
    return F.trunc(day, "month")


def days_between(start: Column | str | date, end: Column | str | date) -> Column:
    start, end = (F.lit(day) if isinstance(day, date) else day for day in (start, end))
    return F.datediff(end, start)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator isn't positive."""
    return F.when(as_double(denominator) > 0, safe_divide(numerator, denominator))


def within_rate(count: Column, total: Column, rate: float | Column) -> Column:
    """Check whether `count <= rate * total`, using decimal arithmetic so that a count exactly at the limit passes."""
    return count <= total * F.lit(rate).cast("decimal(12,9)")


def within_tolerance(actual: str, expected: str, tolerance: float) -> Column:
    """Check whether the actual and expected counts differ by at most `tolerance * expected`."""
    return within_rate(
        F.abs(F.col(actual).cast("decimal(20,0)") - F.col(expected)),
        F.col(expected),
        tolerance,
    )


def _price_share_sql(percent: str) -> str:
    return f"quantity * unit_price * ({percent} * 0.01)"


def _sum_price_share(percent: str) -> Column:
    """Sum `percent` of each gross amount as integer units and micros, about twice as fast as summing wide decimals.

    Only sales whose amount in micros (millionths) overflows 64 bits fall back to decimals, so the result stays exact.
    """
    micros = (
        f"try_multiply(bigint(unit_price * 100), quantity * bigint({percent} * 100))"
    )
    partial_sums = [
        f"sum({micros} DIV 1000000)",
        f"sum({micros} % 1000000) * 0.000001",
        f"sum(IF({micros} IS NULL, {_price_share_sql(percent)}, NULL))",
    ]
    return F.expr(
        " + ".join(f"coalesce({partial_sum}, 0)" for partial_sum in partial_sums)
    )

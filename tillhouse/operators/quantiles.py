"""Exact quantiles per group, without holding a group's values in memory as `percentile` does."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_window_columns, running_sum, total
from tillhouse.operators.skew import HotKeys


def compute_exact_quantiles(
    rows: DataFrame, hot_keys: HotKeys, column: str, **probabilities: float
) -> DataFrame:
    """Compute the named quantiles of `column` per `hot_keys.keys` group with linear interpolation, ignoring nulls.

    Value frequencies are counted first, so each distinct value covers a range of positions in the sorted group.
    """
    value = F.col(column)
    counts_df = (
        rows.where(value.isNotNull())
        .groupBy(*hot_keys.keys, column)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_df = with_window_columns(
        counts_df,
        hot_keys,
        [column],
        _through=running_sum("_rows"),
        _size=total("_rows"),
    )

    def build_quantile_agg(probability: float) -> Column:
        position = (F.col("_size") - 1) * F.lit(Decimal(str(probability)))
        lower, upper = (
            F.min(F.when(F.col("_through") > round_func(position), value))
            for round_func in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position % 1)

    return cumulative_df.groupBy(*hot_keys.keys).agg(
        *[
            build_quantile_agg(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )

"""Exact-size random sampling without a full table sort."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.folders import materialize

# Number of standard deviations the cutoff may differ from its expected value before a retry is needed.
MARGIN = 6


def sample_exactly(
    rows: DataFrame,
    row_count: int,
    sample_size: int,
    random_value: Column,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Select the `sample_size` of `row_count` rows with the smallest `random_value`, which is uniform in [0, 1).

    The cutoff is close to `sample_size / row_count`. Rows well below it are accepted outright, and only the few
    near it, about `2 * MARGIN * sqrt(sample_size)`, are sorted (Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", 2013). `rows` is read once per attempt, and only candidate rows are materialized.
    """
    if not 0 <= sample_size <= row_count:
        raise ValueError(f"Can't sample {sample_size} of {row_count} rows.")
    if sample_size == 0:
        return rows.limit(0)
    margin_rows = MARGIN * (math.sqrt(sample_size) + 1)
    while True:
        is_accepted = random_value < (sample_size - margin_rows) / row_count
        candidates_df = materialize(
            rows.where(random_value < (sample_size + margin_rows) / row_count)
        )
        accepted_count, candidate_count = candidates_df.agg(
            F.count_if(is_accepted), F.count("*")
        ).first()
        if accepted_count <= sample_size <= candidate_count:
            waitlist_df = candidates_df.where(~is_accepted).orderBy(
                random_value, *tie_breakers
            )
            return candidates_df.where(is_accepted).unionByName(
                waitlist_df.limit(sample_size - accepted_count)
            )
        if margin_rows > row_count:
            raise ValueError(f"There are {candidate_count} rows, not {row_count}.")
        margin_rows *= 2

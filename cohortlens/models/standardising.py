"""Z-score standardisation of columns used in distance calculations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, struct, when

from cohortlens.functions.numbers import has_variance


def build_z_score_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return an expression per column that scales it to mean 0 and variance 1 over `df`.

    Constant columns and nulls map to 0. The moments are computed eagerly, in one pass.
    """
    moments = df.agg(
        *(
            struct(avg(name), when(has_variance(name), stddev_pop(name)))
            for name in columns
        )
    ).first()
    return {
        name: coalesce((col(name) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, moments)
    }

"""Run user-supplied SQL against DataFrames registered as temporary views."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or replace a temporary view for each table, then run `query`.

    The views remain available to later queries in the session. `parameters` bind to `:name` markers.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView("`" + name.replace("`", "``") + "`")
    return spark.sql(query, args=dict(parameters or {}))

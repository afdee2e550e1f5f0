"""Infer source column types to detect schema drift and non-numeric values in numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode_outer,
    get,
    lit,
    posexplode,
    when,
)

from cohortlens.functions import csv_text
from cohortlens.sources.archives import MEMBER_KEY, inspect_archives, read_line_blocks

# Ordered from narrowest to widest: a column takes the widest type among its values.
_TYPES = ("integer", "double", "string")


def infer_column_types(archives: DataFrame, name_prefix: str = "student") -> DataFrame:
    """Infer the type of each column in each CSV member whose base name starts with `name_prefix`.

    `inferred_type` covers all `filled_values`, so a single `?` makes a column a string. Columns
    with no values are also strings. A repeated header line counts as a record, as it would for
    any other reader. Members are split into blocks of lines and parsed in parallel.
    """
    members = inspect_archives(archives).members.filter(
        col("landing_name").startswith(name_prefix)
    )
    fields = (
        read_line_blocks(members)
        .withColumn("names", csv_text.parse_header(col("header")))
        .select(*MEMBER_KEY, "names", explode_outer("lines").alias("line"))
        .withColumn("fields", csv_text.split_fields(col("line")))
        .select(
            *MEMBER_KEY, "fields", posexplode("names").alias("index", "column_name")
        )
        .withColumn("field", get("fields", col("index")))
        .withColumn("value", csv_text.unquote(col("field")))
    )
    value = col("value")
    type_index = (
        when(value.rlike(csv_text.INTEGER_PATTERN), 0)
        .when(value.rlike(csv_text.DECIMAL_PATTERN), 1)
        .when(value != "", 2)
    )
    type_name = get(array(*map(lit, _TYPES)), coalesce(F.max(type_index), lit(2)))
    return fields.groupBy(
        *MEMBER_KEY, (col("index") + 1).alias("position"), "column_name"
    ).agg(
        count_if(value != "").alias("filled_values"), type_name.alias("inferred_type")
    )

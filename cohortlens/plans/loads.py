"""Load a report into a warehouse table: filter, validate, cast and overwrite."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, length, lit

from cohortlens.sinks.warehouse import Field, TableSpec, Warehouse
from cohortlens.sources.quoted_csv import read_staged_csv
from cohortlens.workspace import materialise


class LoadValidationError(ValueError):
    """Raised when a value violates its column's type or length limit. No rows are loaded."""


def to_text_columns(spec: TableSpec) -> list[Column]:
    """Cast a report's columns to strings, with nulls as empty strings, to match staged CSV."""
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in spec.names
    ]


def has_required_fields(spec: TableSpec) -> Column:
    """Check that all required fields of a text row are non-empty. Zero and NaN count as present."""
    non_empty_checks = (
        col(field.name) != "" for field in spec.fields if field.required
    )
    return reduce(and_, non_empty_checks, lit(True))


def misfits(field: Field) -> Column:
    """Return a predicate matching strings that violate the field's type or length limit."""
    raw_value = col(field.name)
    if field.is_text:
        return length(raw_value) > field.max_length if field.max_length else lit(False)
    cast_failed = raw_value.try_cast(field.data_type).isNull()
    return cast_failed & (raw_value != "") if field.optional else cast_failed


def validate_and_cast(text_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows missing required fields and cast the rest to the table's schema.

    Raises `LoadValidationError` if any remaining value is invalid. Validation runs as a separate
    pass, so it fails before anything is written and can report every invalid column.
    """
    complete_df = text_df.filter(has_required_fields(spec))
    invalid_counts = complete_df.agg(
        *(count_if(misfits(field)) for field in spec.fields)
    ).first()
    errors = [
        f"{count} value(s) do not fit column {field.name} ({_describe_field_limit(field)})"
        for field, count in zip(spec.fields, invalid_counts)
        if count
    ]
    if errors:
        raise LoadValidationError(f"Load of {spec.name} refused: {'; '.join(errors)}")
    return complete_df.select(
        *(
            col(field.name).try_cast(field.data_type).alias(field.name)
            for field in spec.fields
        )
    )


def load_text(text_df: DataFrame, spec: TableSpec, warehouse: Warehouse) -> None:
    """Create the table if needed and atomically overwrite it with validated rows of `text_df`."""
    warehouse.create(spec)
    warehouse.replace(spec, validate_and_cast(text_df, spec))


def load_staged(
    spark: SparkSession, path: str, spec: TableSpec, warehouse: Warehouse
) -> None:
    """Load a report that was staged as CSV. An empty report truncates the table."""
    load_text(read_staged_csv(spark, path, spec.names), spec, warehouse)


def publish(report: DataFrame, spec: TableSpec, warehouse: Warehouse) -> None:
    """Load a report without CSV staging, applying the same validation as a staged load."""
    load_text(materialise(report).select(*to_text_columns(spec)), spec, warehouse)


def _describe_field_limit(field: Field) -> str:
    if field.is_text:
        return f"at most {field.max_length} characters"
    return field.data_type.simpleString()

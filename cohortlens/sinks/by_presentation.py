"""Parquet tables partitioned by presentation, for single-partition reads and overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, when
from pyspark.sql.types import StructType

from cohortlens.sinks.exports import export_parquet, check_safe_to_overwrite
from cohortlens.workspace import materialise

_PRESENTATION_CODE_COL = "code_presentation"
_PARTITION_COL = "presentation"


def _partition_value(code: Column) -> Column:
    # Partition paths cannot distinguish empty strings from null or contain every character. The
    # original code therefore stays in the data files, and path-unsafe codes are partitioned by hash.
    hashed_value = concat(lit("other-"), coalesce(sha2(code, 256), lit("null")))
    return when(code.rlike(r"\A[A-Za-z0-9]{1,64}\z"), code).otherwise(hashed_value)


class PresentationPartitionedTable:
    """A Parquet table with one partition per `code_presentation` value."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self._schema = StructType(list(schema)).add(_PARTITION_COL, "string")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, without shuffling a presentation into one task."""
        check_safe_to_overwrite(self.spark, self.path, f"{_PARTITION_COL}=")
        self._write(df, "static")

    def replace_presentation(self, code: str, df: DataFrame) -> None:
        """Overwrite only the partition for presentation `code` with the matching rows of `df`."""
        partition_df = materialise(df.filter(col(_PRESENTATION_CODE_COL) == code))
        if partition_df.isEmpty():
            # A dynamic overwrite replaces only the partitions that it has rows for.
            partition_value = (
                self.spark.range(1).select(_partition_value(lit(code))).first()[0]
            )
            export_parquet(
                partition_df, f"{self.path}/{_PARTITION_COL}={partition_value}"
            )
        else:
            self._write(partition_df, "dynamic")

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self._scan().drop(_PARTITION_COL)

    def read_presentation(self, code: str | None) -> DataFrame:
        """Read one presentation, using partition pruning to skip the others."""
        partition_value = _partition_value(lit(code).cast("string"))
        return (
            self._scan()
            .filter(col(_PARTITION_COL) == partition_value)
            .drop(_PARTITION_COL)
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        (
            df.withColumn(_PARTITION_COL, _partition_value(col(_PRESENTATION_CODE_COL)))
            .write.option("partitionOverwriteMode", overwrite_mode)
            .parquet(self.path, mode="overwrite", partitionBy=_PARTITION_COL)
        )

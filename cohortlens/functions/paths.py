"""Map source file paths to file names in the flat landing directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, split, substring_index, when

LANDED_SUFFIX = ".csv"


def base_name(path: Column) -> Column:
    """Return the last path segment, which prevents path traversal such as `../x.csv`."""
    return substring_index(path, "/", -1)


def sanitize_path(path: Column) -> Column:
    """Remove empty, `.` and `..` segments so that the path cannot escape its base directory."""
    return array_join(
        F.filter(split(path, "/"), lambda segment: ~segment.isin("", ".", "..")), "/"
    )


def landing_name(path: Column) -> Column:
    """Return the base name if the path ends in `.csv` (case-sensitive), otherwise null."""
    return when(path.endswith(LANDED_SUFFIX), base_name(path))

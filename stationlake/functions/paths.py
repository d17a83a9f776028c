"""Conversion of column values to safe path components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's path escaping can expand one byte to three, and file names are limited to 255 bytes.
MAX_PARTITION_NAME_BYTES = 75


def safe_partition_name(column: Column | str) -> Column:
    """Return the value, or its MD5 hash if it is too long for a partition directory name."""
    value = F.col(column) if isinstance(column, str) else column
    return F.when(
        F.octet_length(value) > MAX_PARTITION_NAME_BYTES, F.md5(value)
    ).otherwise(value)

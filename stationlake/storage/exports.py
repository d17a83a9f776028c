"""CSV and JSON exports for users and front ends.

Each export writes to a new directory and never overwrites existing data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spreadsheet-compatible RFC 4180: quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
JSON_OPTIONS = {"ignoreNullFields": "false"}


def export_csv(
    df: DataFrame, path: str, labels: Mapping[str, str] | None = None
) -> None:
    """Write CSV with a header and nulls as empty fields.

    ``labels`` selects the columns to export and maps each to its header.
    """
    if labels:
        df = df.select(*[F.col(name).alias(label) for name, label in labels.items()])
    df.write.options(**CSV_OPTIONS).csv(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON record per line, including null fields."""
    df.write.options(**JSON_OPTIONS).json(path)

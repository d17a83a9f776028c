"""Filter Parquet rows by position, based on a selection computed from a few of their columns.

A row's position is its file and its index within that file. Only keys and positions are shuffled
to compute the selection. The result is joined back as bitmaps with one bit per row, which avoids
shuffling the wide rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import lookup_join

ROW_POSITION_COLUMNS = ("_file", "_row")

# Number of bits in a bitmap built by Spark's ``bitmap_construct_agg``.
ROWS_PER_BITMAP = 32768


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` to a DataFrame read directly from Parquet files."""
    position_cols = (F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    return df.withColumns(dict(zip(ROW_POSITION_COLUMNS, position_cols, strict=True)))


def _filter_by_positions(
    df: DataFrame, positions_df: DataFrame, listed: bool
) -> DataFrame:
    block = F.floor(F.col("_row") / ROWS_PER_BITMAP).alias("_block")
    bit = F.col("_row") % ROWS_PER_BITMAP
    bitmaps = positions_df.groupBy("_file", block).agg(
        F.bitmap_construct_agg(bit).alias("_bitmap")
    )
    # Wrap the bitmap in an array: ``lookup_join`` measures the size of nested values, but assumes
    # that a plain binary value is a short digest.
    bitmaps = bitmaps.withColumn("_bitmap", F.array("_bitmap"))
    byte = F.substring(F.get("_bitmap", 0), (bit / 8).cast("int") + 1, 1)
    is_set = F.getbit(
        F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    joined_df = lookup_join(df.select("*", block), bitmaps, ["_file", "_block"], "left")
    return joined_df.filter(is_set == listed).drop(
        *ROW_POSITION_COLUMNS, "_block", "_bitmap"
    )


def keep_row_positions(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the rows at the given positions, dropping ``ROW_POSITION_COLUMNS``."""
    return _filter_by_positions(df, positions_df, listed=True)


def exclude_row_positions(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the rows not at the given positions, dropping ``ROW_POSITION_COLUMNS``."""
    return _filter_by_positions(df, positions_df, listed=False)

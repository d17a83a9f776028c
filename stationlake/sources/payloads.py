"""Parse the provider's JSON responses for personal stations: ``{"observations": [...]}``.

Bodies are parsed in two steps, first the envelope and then each element individually, so that a
malformed observation is rejected without discarding the rest of its response.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.field_maps import CURRENT_FIELDS, FieldMap
from stationlake.sources.json_text import (
    disambiguate_json_elements,
    prevent_inlining,
    parse_documents,
)
from stationlake.sources.tables import read_text_files
from stationlake.storage.folders import COMPRESSED_JSON_OPTIONS, ScratchFolder

HTTP_OK = 200

# Sentinel position reported when an entire file cannot be parsed.
WHOLE_FILE_POSITION = -1


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Parse the ``body`` of the responses whose ``status`` is 200.

    Adds ``valid_json`` and ``well_formed``, both false for any other status, and ``elements``:
    the JSON string of each observation, or null if the body has no observations array.
    """
    body = F.when(F.col("status") == HTTP_OK, F.col("body"))
    parsed_df = parse_documents(responses, body, "struct<observations: array<string>>")
    elements = disambiguate_json_elements(
        F.col("document.observations"), F.col("body"), "$.observations"
    )
    return parsed_df.withColumn("elements", elements).drop("document")


def flatten_element(df: DataFrame, field_map: FieldMap) -> DataFrame:
    """Parse the JSON in ``element``, adding ``is_object``, ``parsed`` and the mapped columns."""
    is_object = F.coalesce(F.col("element").startswith("{"), F.lit(False))
    parsed = F.from_json(F.when(is_object, F.col("element")), field_map.json_schema)
    return df.withColumn("parsed", prevent_inlining(parsed)).select(
        "*", is_object.alias("is_object"), *field_map.flatten("parsed")
    )


def explode_elements(
    envelopes: DataFrame, field_map: FieldMap, *passthrough_cols: str
) -> DataFrame:
    """Explode ``elements`` into flattened rows; ``position`` is null if there are no elements."""
    elements = F.posexplode_outer("elements").alias("position", "element")
    return flatten_element(
        envelopes.select(*passthrough_cols, "valid_json", elements), field_map
    )


def rejection_reason(**extra_conditions: Column) -> Column:
    """Return the first rejection reason that applies to an exploded row, or null if it is valid."""
    reason = (
        F.when(~F.col("valid_json"), "unreadable_file")
        .when(~F.col("is_object"), "not_an_object")
        .when(F.isnull("station_id"), "no_station")
        .when(F.isnull("local_time"), "no_valid_time")
    )
    for name, condition in extra_conditions.items():
        reason = reason.when(condition, name)
    return reason


def parse_observations(
    responses: DataFrame,
    field_map: FieldMap,
    *passthrough_cols: str,
    **extra_conditions: Column
) -> DataFrame:
    """Flatten HTTP 200 responses into one row per observation or unparseable body.

    The output has ``passthrough_cols``, ``position``, the mapped columns and ``reason``. The
    reason is null for valid rows; rejected rows keep their raw JSON in ``evidence``.
    """
    envelopes = parse_response_bodies(responses.filter(F.col("status") == HTTP_OK))
    # Wrap an unparseable body in a single-element array so that it is preserved in ``evidence``.
    elements = F.when(F.col("valid_json"), F.col("elements")).otherwise(F.array("body"))
    exploded_df = explode_elements(
        envelopes.withColumn("elements", elements), field_map, *passthrough_cols
    )
    validated_df = exploded_df.dropna(subset="position").withColumn(
        "reason", rejection_reason(**extra_conditions)
    )
    return validated_df.select(
        *passthrough_cols,
        F.when(F.col("valid_json"), F.col("position"))
        .otherwise(WHOLE_FILE_POSITION)
        .alias("position"),
        *field_map.columns,
        "reason",
        F.when(F.isnotnull("reason"), F.col("element")).alias("evidence"),
    )


def parse_first_observations(
    responses: DataFrame, field_map: FieldMap = CURRENT_FIELDS
) -> DataFrame:
    """Flatten the first observation of each response, setting ``expired`` if there is none."""
    passthrough_cols = [
        name for name in responses.columns if name not in ("status", "body")
    ]
    first_df = parse_response_bodies(responses).select(
        *passthrough_cols, F.get("elements", 0).alias("element")
    )
    expired = (~F.col("is_object")).alias("expired")
    return flatten_element(first_df, field_map).select(
        *passthrough_cols, expired, *field_map.columns
    )


@contextmanager
def as_json_files(responses: DataFrame) -> Iterator[DataFrame]:
    """Stage HTTP 200 responses as temporary JSON files and yield a DataFrame that reads them.

    Each line is one response. The files are small and compressed, and Spark assigns them to tasks
    by size, which parallelizes parsing without shuffling the bodies. They are deleted on exit.
    """
    successful_df = responses.filter(F.col("status") == HTTP_OK).select(
        "response_id", "status", "body"
    )
    with ScratchFolder(responses.sparkSession) as staging_dir:
        successful_df.write.options(**COMPRESSED_JSON_OPTIONS).json(staging_dir.path)
        yield responses.sparkSession.read.schema(successful_df.schema).json(
            staging_dir.path, mode="FAILFAST"
        )


def read_payload_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read each ``root/<alias>/<name>.json`` file as an HTTP 200 response with a ``file_path``."""
    files_df = read_text_files(spark, root, "*.json")
    return files_df.select(
        "file_path", F.lit(HTTP_OK).alias("status"), F.col("content").alias("body")
    )

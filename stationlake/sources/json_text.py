"""Strict parsing of JSON string columns that avoids repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_mismatch",
}


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each dependent filter."""
    return F.explode(F.array(expr))


def parse_documents(df: DataFrame, json_col: Column, sql_type: str) -> DataFrame:
    """Parse a JSON string column as ``sql_type`` and add three columns.

    ``valid_json`` is true if the string is exactly one complete JSON value. ``well_formed`` is
    true if that value also matches the schema, in which case ``document`` holds the parsed value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the
    string is wrapped in an object with a final sentinel field, which is only reached if any
    trailing content consists of more fields. To rule those out too, the string is also wrapped in
    an array, where fields are invalid, and must be its only element.
    """
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_col, F.lit("]"))) == 1
    )
    wrapped = F.when(
        is_single_value,
        F.concat(F.lit('{"document":'), json_col, F.lit(',"complete":true}')),
    )
    schema = f"document {sql_type}, complete boolean, _mismatch string"
    parsed_df = df.withColumn(
        "_parsed", prevent_inlining(F.from_json(wrapped, schema, STRICT_JSON_OPTIONS))
    )
    corrupt_record = F.col("_parsed._mismatch")
    matches_schema = corrupt_record.isNull() & F.isnotnull("_parsed.complete")
    is_schema_mismatch = F.try_variant_get(
        F.try_parse_json(corrupt_record), "$.complete", "boolean"
    ).isNotNull()
    return parsed_df.withColumns(
        {
            "valid_json": matches_schema | is_schema_mismatch,
            "well_formed": matches_schema & F.isnotnull("_parsed.document"),
            "document": F.when(matches_schema, F.col("_parsed.document")),
        }
    ).drop("_parsed")


def disambiguate_json_elements(
    elements: Column, json_col: Column, json_path: str
) -> Column:
    """Ensure that only JSON objects start with a brace in an array parsed as strings.

    Spark unquotes string elements, so a string containing JSON would look like an object. The few
    documents that may contain one are reparsed with a slower method that preserves the quotes.
    """
    variants = F.try_variant_get(
        F.try_parse_json(json_col), json_path, "array<variant>"
    )
    is_ambiguous = elements.isNotNull() & json_col.contains('"{')
    return F.coalesce(
        F.when(is_ambiguous, F.transform(variants, lambda v: F.to_json(v))), elements
    )

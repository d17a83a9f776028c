"""Parse whitespace-delimited buoy text files: a header line, then one record per line.

Column layouts vary between files. Each file's header is resolved to field indices once, before
its lines are exploded, so parsing needs no join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.numbers import parse_number
from stationlake.functions.times import instant_from_parts
from stationlake.sources.buoys import OPTIONAL_TIME_PARTS, TIME_PARTS
from stationlake.sources.json_text import prevent_inlining

# Header aliases (current name first) and missing-value sentinel for each measure. Sentinels vary
# by measure, so a direction of 99 and a pressure of 999 are valid readings.
MEASURE_FIELDS = {
    "wdir": (("WDIR", "WD", "DIR"), 999),
    "wspd": (("WSPD", "SPD"), 99),
    "gst": (("GST", "GSP"), 99),
    "wvht": (("WVHT", "H0"), 99),
    "dpd": (("DPD", "DOMPD"), 99),
    "apd": (("APD", "AVP"), 99),
    "mwd": (("MWD",), 999),
    "pres": (("PRES", "BAR", "BARO"), 9999),
    "atmp": (("ATMP",), 999),
    "wtmp": (("WTMP",), 999),
    "dewp": (("DEWP",), 999),
    "vis": (("VIS",), 99),
    "ptdy": (("PTDY",), 99),
    "tide": (("TIDE",), 99),
    "gdr": (("GDR",), 999),
    "gtime": (("GTIME", "GMN"), 9999),
}
TEXT_MEASURES = tuple(MEASURE_FIELDS)


def _words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _find_header_index(aliases: Sequence[str]) -> Column:
    """Return the 0-based index in ``header`` of the first matching alias, or null if none match."""
    positions = [
        F.nullif(F.array_position("header", name), F.lit(0)) for name in aliases
    ]
    return (F.coalesce(*positions) - 1).cast("int")


def _get_field(name: str) -> Column:
    return F.get("fields", F.col(f"index.{name}"))


def _parse_time_part(name: str) -> Column:
    value = F.when(
        _get_field(name).rlike(r"^\d{1,4}\z"), _get_field(name).try_cast("int")
    )
    if name in OPTIONAL_TIME_PARTS:
        return F.when(F.isnull(f"index.{name}"), 0).otherwise(value)
    return value


def _parse_measure(name: str) -> Column:
    _, sentinel = MEASURE_FIELDS[name]
    return F.nullif(parse_number(_get_field(name)), F.lit(float(sentinel))).alias(name)


def parse_buoy_files(
    files: DataFrame, measures: Sequence[str] = TEXT_MEASURES
) -> DataFrame:
    """Parse each file's ``content`` into one row per data line, keeping the file's other columns.

    Rows have ``line_no``, ``time_utc``, the measures and ``reason``, which is null for valid lines.
    Lines with the wrong field count or an invalid timestamp keep their raw text in ``evidence``.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    header_aliases = {
        **TIME_PARTS,
        **{name: MEASURE_FIELDS[name][0] for name in measures},
    }
    header = _words(F.regexp_extract("content", r"^\uFEFF?[ \t]*#?([^\n]*)", 1))
    index = F.struct(
        *[
            _find_header_index(aliases).alias(name)
            for name, aliases in header_aliases.items()
        ]
    )
    indexed_files = files.withColumn("header", header).withColumns(
        {"index": index, "width": F.size("header")}
    )
    lines = indexed_files.select(
        *passthrough_columns,
        "index",
        "width",
        F.posexplode(F.split("content", "\n")).alias("offset", "line"),
    )
    is_data_line = (F.col("offset") > 0) & F.col("line").rlike(r"^\s*[^#\s]")
    time_utc = instant_from_parts(*[_parse_time_part(name) for name in TIME_PARTS])
    reason = F.when(F.size("fields") != F.col("width"), "wrong_field_count").when(
        F.isnull("time_utc"), "no_valid_time"
    )
    return (
        lines.filter(is_data_line)
        .withColumn("fields", prevent_inlining(_words(F.col("line"))))
        .withColumn("time_utc", prevent_inlining(time_utc))
        .select(
            *passthrough_columns,
            (F.col("offset") + 1).alias("line_no"),
            "time_utc",
            *[_parse_measure(name) for name in measures],
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("line")).alias("evidence"),
        )
    )

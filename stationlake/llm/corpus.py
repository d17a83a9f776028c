"""Corpus table reader and DataFrame transformations shared by several operators."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import prepare_session

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and any extra columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    Only the key column is shuffled unless there are duplicate keys.
    """
    df = df.filter(F.col(key_col).isNotNull())
    if df.select(key_col).groupBy(key_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(order_col, F.to_json(row))).alias("row")
    return df.groupBy(key_col).agg(max_row).select("row.*")


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan (cumulative sum by default) in log(n) steps."""
    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return F.aggregate(exponents, values, scan_step)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text, given as ``start`` and ``end`` code point offsets.

    Overlapping spans are merged and replaced once. The gaps between spans are sliced from a UTF-32
    copy, whose fixed width allows random access without scanning from the start of the text.
    """
    sorted_spans = F.sort_array(
        F.arrays_zip(spans["start"].alias("start"), spans["end"].alias("end"))
    )
    layout = F.struct(
        F.encode(text, "UTF-32").alias("code_points"),
        F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0).alias(
            "gap_starts"
        ),
        F.array_append(sorted_spans["start"], F.length(text)).alias("gap_ends"),
    )

    def join_gaps(layout: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            length = layout["gap_ends"][i] - start
            gap_bytes = F.substring(layout["code_points"], 4 * start + 1, 4 * length)
            return F.when(
                length >= 0,
                F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32"),
            )

        return F.array_join(F.transform(layout["gap_starts"], extract_gap), replacement)

    # Bind the layout to a lambda argument so it is evaluated once per row, not once per span.
    return F.when(
        F.size(spans) > 0, F.transform(F.array(layout), join_gaps)[0]
    ).otherwise(text)

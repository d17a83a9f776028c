"""Revenue reports. Amounts stay decimal, so totals do not depend on row order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.money import mean_amount
from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.periods import top_rows
from stationlake.operators.sequences import number_rows
from stationlake.schemas import EQUIPMENT_SALES
from stationlake.sources.tables import read_as_stored
from stationlake.storage.exports import export_csv, export_json
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake

# Column headers for the top reps CSV export.
REP_HEADINGS = {
    "sales_rep": "Sales Rep",
    "num_sales": "# Sales",
    "total_units": "Units",
    "total_sales": "Revenue",
}


def _aggregate_revenue(
    sales: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    return sales.groupBy(group_col).agg(
        *extra_aggs, F.sum("total_sale").alias("total_sales")
    )


def _revenue_sort_order(group_col: str) -> list[Column]:
    return [F.desc_nulls_last("total_sales"), F.asc_nulls_last(group_col)]


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total revenue, the unweighted mean unit price and the top product by revenue."""
    sales = read_as_stored(spark, data_dir, EQUIPMENT_SALES)
    top_product = (
        _aggregate_revenue(sales, "product_type")
        .orderBy(*_revenue_sort_order("product_type"))
        .limit(1)
    )
    return sales.agg(
        F.sum("total_sale").alias("total_revenue"),
        mean_amount(F.col("unit_price")).alias("avg_unit_price"),
    ).withColumn("top_product", top_product.select("product_type").scalar())


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue. Sales with a null region form their own group."""
    regions = _aggregate_revenue(
        read_as_stored(spark, data_dir, EQUIPMENT_SALES), "region"
    )
    ranked = number_rows(regions, _revenue_sort_order("region"), "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def sales_window_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Report sales metrics for today and since the start of the month, and export them as JSON."""
    today = as_of.date()
    windows = {"today": F.col("sale_date") == today, "month": F.lit(True)}
    metrics = {
        window: {
            "total_revenue": F.sum(F.when(in_window, F.col("total_sale"))),
            "avg_unit_price": mean_amount(F.when(in_window, F.col("unit_price"))),
            "transactions": F.count_if(in_window),
        }
        for window, in_window in windows.items()
    }
    window_structs = [
        F.struct(*[value.alias(name) for name, value in metrics[window].items()]).alias(
            window
        )
        for window in windows
    ]
    sales = read_as_stored(spark, data_dir, EQUIPMENT_SALES)
    summary = checkpoint(
        sales.filter(F.col("sale_date") >= today.replace(day=1)).agg(*window_structs)
    )
    export_json(summary, open_lake(spark, lake_dir).new_report_path("sales_windows"))
    return summary.select(
        *[F.col(w)[name].alias(f"{w}_{name}") for w in windows for name in metrics[w]]
    )


def top_reps_export(
    spark: SparkSession,
    data_dir: str,
    *,
    reps: int = 5,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Find the top reps by revenue since the start of the year, and export them as CSV."""
    sales = read_as_stored(spark, data_dir, EQUIPMENT_SALES)
    totals = _aggregate_revenue(
        sales.filter(F.col("sale_date") >= as_of.date().replace(month=1, day=1)),
        "sales_rep",
        F.count("*").alias("num_sales"),
        F.sum("units_sold").alias("total_units"),
    )
    top_reps = checkpoint(top_rows(totals, _revenue_sort_order("sales_rep"), reps))
    export_csv(
        top_reps, open_lake(spark, lake_dir).new_report_path("top_reps"), REP_HEADINGS
    )
    return top_reps

"""Running sales totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.money import mean_amount
from stationlake.schemas import EQUIPMENT_SALES, MONEY_TYPE, MONEY_TOTAL_TYPE, TableSpec
from stationlake.storage.lake import open_lake
from stationlake.streaming.inbox import NUM_INBOX_BATCHES, Feed, StreamingJob

SALES_FEED = Feed(EQUIPMENT_SALES, "order_id")
SALES_TOTALS = TableSpec(
    "sales_totals",
    {
        "sale_date": "date",
        "region": "string",
        "transactions": "bigint",
        "total_units": "bigint",
        "total_revenue": MONEY_TOTAL_TYPE,
        "avg_unit_price": MONEY_TYPE,
    },
    key=("sale_date", "region"),
    dated_by="sale_date",
)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame of sales by date and region."""
    return (
        sales.filter(F.isnotnull("sale_date"))
        .groupBy(*SALES_TOTALS.key)
        .agg(
            F.count("*").alias("transactions"),
            F.sum("units_sold").alias("total_units"),
            F.sum("total_sale").alias("total_revenue"),
            mean_amount(F.col("unit_price")).alias("avg_unit_price"),
        )
    )


def stream_sales_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Maintain daily sales totals by region as sales arrive.

    Sales have no unique key, so exactly-once counting relies on Spark's checkpointed state. Each
    micro-batch emits the full totals of the groups it changed, so the upsert is idempotent.
    """
    lake = open_lake(spark, lake_dir)
    totals = lake.table(SALES_TOTALS)
    stream = StreamingJob(
        "sales", SALES_FEED, lake, lambda df, _: totals.upsert(df), daily_totals
    )
    stream.run(data_dir, inbox_dir, deliveries)
    return totals.read()

"""Book new sales by assigning order ids and appending them to the sales table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.merges import filter_new_rows
from stationlake.operators.sequences import number_rows
from stationlake.schemas import EQUIPMENT_SALES, MONEY_TYPE, SALE_ENTRIES, TableSpec
from stationlake.sources.tables import lake_copy, read_as_stored
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.table import Table

RESERVATIONS = TableSpec(
    "order_reservations",
    dict.fromkeys(
        ("first_order_id", "orders", "first_entry_id", "last_entry_id"), "bigint"
    ),
    key=("first_order_id",),
)


def build_orders(entries: DataFrame, first_order_id: int) -> DataFrame:
    """Assign consecutive order ids in ``entry_id`` order, and derive the sale date and total.

    A total that overflows the money type becomes null; the entry is still booked.
    """
    orders = number_rows(entries, ["entry_id"], "order_id", first_order_id)
    total = (F.col("units_sold") * F.col("unit_price")).try_cast(MONEY_TYPE)
    derived_columns = {"sale_date": F.to_date("sale_timestamp"), "total_sale": total}
    return orders.withColumns(derived_columns).select(*EQUIPMENT_SALES.columns)


def _get_last_reservation(lake: Lake) -> Row | None:
    return lake.table(RESERVATIONS).read().orderBy(F.desc("first_order_id")).first()


def _get_next_order_id(sales: Table, reservation: Row | None) -> int:
    next_id = (sales.greatest("order_id") or 0) + 1
    if reservation is None:
        return next_id
    return max(next_id, reservation.first_order_id + reservation.orders)


def book_entries(lake: Lake, data_dir: str, entries: DataFrame) -> range:
    """Append entries to the lake's copy of the sales table, and return the assigned order ids."""
    sales = lake_copy(lake, data_dir, EQUIPMENT_SALES)
    first_id = _get_next_order_id(sales, _get_last_reservation(lake))
    return range(first_id, first_id + sales.append(build_orders(entries, first_id)))


def book_new_entries(
    lake: Lake, data_dir: str, entries: DataFrame, last_booked_id: int | None
) -> tuple[int, int | None]:
    """Book each entry exactly once; return the count of orders written and the last entry id.

    Order ids are reserved before they are written. If the last reservation extends past
    ``last_booked_id``, its run was interrupted, and its missing orders are appended first.
    """
    sales = lake_copy(lake, data_dir, EQUIPMENT_SALES)
    rows_written = 0
    entry_id = F.col("entry_id")

    def build_reserved_orders(reservation: Row) -> DataFrame:
        is_reserved = entry_id.between(
            reservation.first_entry_id, reservation.last_entry_id
        )
        return build_orders(entries.filter(is_reserved), reservation.first_order_id)

    last_reservation = _get_last_reservation(lake)
    if last_reservation and last_reservation.last_entry_id != last_booked_id:
        existing_orders = sales.read().filter(
            F.col("order_id") >= last_reservation.first_order_id
        )
        rows_written = sales.append(
            filter_new_rows(
                existing_orders, build_reserved_orders(last_reservation), ["order_id"]
            )
        )
    reservation_df = checkpoint(
        (
            entries.filter(entry_id > last_reservation.last_entry_id)
            if last_reservation
            else entries
        )
        .agg(
            F.lit(_get_next_order_id(sales, last_reservation)),
            F.count("*"),
            F.min(entry_id),
            F.max(entry_id),
        )
        .toDF(*RESERVATIONS.columns)
    )
    new_reservation = reservation_df.first()
    if not new_reservation.orders:
        return rows_written, last_reservation and last_reservation.last_entry_id
    lake.table(RESERVATIONS).append(reservation_df)
    return (
        rows_written + sales.append(build_reserved_orders(new_reservation)),
        new_reservation.last_entry_id,
    )


def sales_append(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Append all sale entries with order ids after the highest stored id, and return the new rows.

    Not idempotent: identical entries are distinct sales, so a rerun appends the entries again.
    """
    lake = open_lake(spark, lake_dir)
    order_ids = book_entries(
        lake, data_dir, read_as_stored(spark, data_dir, SALE_ENTRIES)
    )
    return (
        lake.table(EQUIPMENT_SALES).read().filter(F.col("order_id") >= order_ids.start)
    )

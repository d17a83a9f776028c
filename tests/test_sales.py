import csv
from datetime import date
from decimal import Decimal

from stationlake import jobs
from tests.support import (
    read_json_report,
    list_report_files,
    read_lake_table,
    tuples,
    parse_utc,
)


def test_append_continues_from_max_order_id(spark, tables, lake):
    sale = {
        "sale_timestamp": parse_utc("2024-03-01 23:59"),
        "unit_price": Decimal("0.1"),
    }
    data_dir = tables(
        sale_entries=[{"entry_id": 90}, {"entry_id": 7, "units_sold": 3, **sale}]
    )
    for first_order_id in (1, 3):
        appended_df = jobs.sales_append(spark, data_dir, lake_dir=lake.root)
        assert tuples(appended_df, "order_id", "sale_date", "total_sale") == [
            (first_order_id, date(2024, 3, 1), Decimal("0.30")),
            (first_order_id + 1, None, None),
        ]
    assert read_lake_table(lake, "equipment_sales").count() == 4


def test_csv_export_preserves_special_characters_in_names(spark, tables, lake):
    totals_by_rep = {'Vale, "Jo"': 9, "Vale ": 5, "Vale": 5, None: 5, "Idle": None}
    sales = [
        {
            "sale_date": date(2024, 1, 1),
            "sales_rep": rep,
            "total_sale": total and Decimal(total),
        }
        for rep, total in totals_by_rep.items()
    ]
    jobs.top_reps_export(spark, tables(equipment_sales=sales), lake_dir=lake.root)
    (file,) = list_report_files(lake, "top_reps", "csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["Sales Rep", "# Sales", "Units", "Revenue"],
        ['Vale, "Jo"', "1", "", "9.00"],
        ["Vale", "1", "", "5.00"],
        ["Vale ", "1", "", "5.00"],
        ["", "1", "", "5.00"],
        ["Idle", "1", "", ""],
    ]


def test_day_without_sales_is_exported_with_nulls(spark, tables, lake):
    amounts = {"unit_price": Decimal(2), "total_sale": Decimal(4)}
    sales = [
        {"sale_date": day, **amounts}
        for day in (date(2024, 2, 29), date(2024, 5, 1), None)
    ]
    jobs.sales_window_summary(spark, tables(equipment_sales=sales), lake_dir=lake.root)
    assert read_json_report(lake, "sales_windows") == [
        {
            "today": {"total_revenue": None, "avg_unit_price": None, "transactions": 0},
            "month": {"total_revenue": 4, "avg_unit_price": 2, "transactions": 1},
        }
    ]

"""Train a classifier on the provider's QC status to score readings the provider never checked."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.moisture import dewpoint
from stationlake.functions.times import timestamp_ntz_lit
from stationlake.functions.units import convert
from stationlake.plans.learning.models import (
    build_examples,
    clamp,
    fit_logistic_regression,
)
from stationlake.plans.learning.station_forecasts import DEFAULT_TEST_FROM
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import PLAUSIBLE_RANGES
from stationlake.sources.tables import read_table

QC_FAILED = "0"
QC_PASSED = "1"

# Maps each average column to its min and max columns.
MIN_MAX_COLUMNS = {
    "avg_temp": ("temp_min", "temp_max"),
    "avg_humidity": ("humidity_min", "humidity_max"),
    "avg_wnd_spd": ("wnd_spd_min", "wnd_spd_max"),
}


def inconsistency_features() -> list[Column]:
    """Return bucketed inconsistency magnitudes, plus flags for out-of-range and null values."""
    temp = F.col("avg_temp")
    implied_dewpoint = convert(
        dewpoint(convert(temp, "F", "C"), F.col("avg_humidity")), "C", "F"
    )
    deviations = [
        F.greatest(F.col(min_col) - F.col(avg_col), F.col(avg_col) - F.col(max_col))
        for avg_col, (min_col, max_col) in MIN_MAX_COLUMNS.items()
    ]
    deviations += [
        F.least(
            F.abs(temp - F.col("avg_heat_indx")), F.abs(temp - F.col("avg_wnd_chill"))
        ),
        F.abs(implied_dewpoint - F.col("avg_dewpt")),
        F.col("avg_dewpt") - temp,
        F.col("avg_wnd_spd") - F.col("avg_wnd_gust"),
    ]
    out_of_range_flags = [
        ~F.col(name).between(*bounds) for name, bounds in PLAUSIBLE_RANGES.items()
    ]
    null_flags = [F.isnull(name) for name in PLAUSIBLE_RANGES]
    return [
        *[F.rint(clamp(deviation, 0, 20) / 4) for deviation in deviations],
        *out_of_range_flags,
        *null_flags,
    ]


def qc_failure_score(
    spark: SparkSession, data_dir: str, *, test_from: datetime = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict the QC failure probability of readings from ``test_from`` on.

    The model is trained on the earlier readings.
    """
    status = F.col("qcstatus")
    is_failed = F.when(status.isin(QC_FAILED, QC_PASSED), status == QC_FAILED)
    readings_df = read_table(spark, data_dir, WEATHER_RAW).withColumns(
        {
            "failed": is_failed,
            "tested": F.col("local_time") >= timestamp_ntz_lit(test_from),
        }
    )
    output_cols = ["load_seq", "station_id", "failed"]
    label = F.when(~F.col("tested"), F.col("failed"))
    examples_df = build_examples(
        readings_df, inconsistency_features(), label, [*output_cols, "tested"]
    )
    score = fit_logistic_regression(examples_df, pooled=True).alias("score")
    return examples_df.filter("tested").select(*output_cols, score)

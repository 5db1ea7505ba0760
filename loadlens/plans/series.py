"""Jobs that prepare meter readings for hourly load forecasting.

Each public function takes a SparkSession and the folder holding the tables, and returns one lazy
DataFrame. They share one plan: clean readings -> linear interpolation (limit 10) -> hourly
means on a dense grid -> one-hour lag framing -> chronological split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import timeseries as ts
from loadlens.operators.demand import site_demand
from loadlens.sources.tables import read_table

KEYS = ["meter_id"]
VARS = ts.VARIABLES
LAGS = [f"{v}_t_minus_1" for v in VARS]
TARGET = "var1_t"
PREPARED_COLUMNS = ["meter_id", "hour", *LAGS, TARGET]
EXCLUDED_MEASURE = "global_intensity"
INTERPOLATION_LIMIT = 10


def read_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading row with a declared schema, without global_intensity, NaN as NULL.

    Repeats and corrections are kept; infinities stay.
    """
    readings = ts.exclude_columns(read_table(spark, base_dir, "readings"), EXCLUDED_MEASURE)
    return ts.nan_as_null(readings, ts.VARIABLE_MEASURES)


def exclude_columns(spark: SparkSession, base_dir: str, exclude: str = EXCLUDED_MEASURE) -> DataFrame:
    """Every readings row unchanged, with every column but ``exclude`` in table order."""
    return ts.exclude_columns(read_table(spark, base_dir, "readings"), exclude)


def clean_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings (latest version per meter and time, NaN as NULL) with measures as var1..var6."""
    clean = ts.clean_readings(read_table(spark, base_dir, "readings"), KEYS)
    return clean.select("meter_id", "hour", "dt",
                        *[F.col(m).alias(v) for m, v in zip(ts.VARIABLE_MEASURES, VARS)])


def interpolated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings with gaps filled linearly by row position (limit 10), keeping ``hour``."""
    return ts.interpolate_linear(clean_variables(spark, base_dir), KEYS, "dt", VARS,
                                 limit=INTERPOLATION_LIMIT, chunk="hour")


def interpolate_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per clean reading with var1..var6 linearly interpolated per meter (limit 10)."""
    return interpolated(spark, base_dir).select("meter_id", "dt", *VARS)


def hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means of the interpolated readings, for hours that hold readings."""
    return ts.resample_mean(interpolated(spark, base_dir), KEYS, VARS)


def resample_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter's hourly means of its clean readings on a dense hourly grid; empty hours are NULL.

    Missing readings are left out of the mean, not interpolated.
    """
    means = ts.resample_mean(clean_variables(spark, base_dir), KEYS, VARS)
    return ts.dense_hourly_grid(means, KEYS, VARS).select("meter_id", "hour", *VARS)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly grid rows whose six means are all present; infinite means stay."""
    return resample_mean(spark, base_dir).na.drop("any", subset=VARS)


def align_shifted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid hour beside the previous grid hour's means; no row dropped."""
    h = hourly(spark, base_dir)
    return ts.frame_supervised(h, KEYS, VARS, n_in=1, n_out=1, dropnan=False,
                               grid=ts.dense_hourly_grid(h, KEYS, VARS))


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid hour with each variable's mean one grid hour earlier."""
    h = hourly(spark, base_dir)
    return ts.lag_features(ts.dense_hourly_grid(h, KEYS, VARS), h, KEYS, VARS, n_in=1)


def lead_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid hour with each variable's mean at this hour and the next grid hour."""
    h = hourly(spark, base_dir)
    return ts.lead_targets(ts.dense_hourly_grid(h, KEYS, VARS), h, KEYS, VARS, n_out=2)


def to_supervised(spark: SparkSession, base_dir: str) -> DataFrame:
    """One lag and one output per variable, keeping rows where all twelve values are present."""
    return ts.frame_supervised(hourly(spark, base_dir), KEYS, VARS, n_in=1, n_out=1, dropnan=True)


def prepare_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter and hour: the six lag features and the next-hour target var1_t.

    Incomplete rows are dropped over all twelve framed columns before var2_t..var6_t are
    discarded, so a gap in any variable of hour t removes the row.
    """
    return to_supervised(spark, base_dir).select(*PREPARED_COLUMNS)


def select_lags_and_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six lag columns and var1_t of the supervised frame."""
    return prepare_series(spark, base_dir)


def prepared_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared rows with their chronological split (earlier 70% train per meter)."""
    return ts.chronological_split(prepare_series(spark, base_dir), KEYS, "hour", 7, 10)


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter, prepared rows numbered by hour: row r of n is test when 10 r > 7 n."""
    return prepared_split(spark, base_dir).select("meter_id", "hour", "split")


def to_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each prepared row as a one-step sequence of the six lags, with var1_t as label."""
    return prepare_series(spark, base_dir).select(
        "meter_id", "hour", F.array(F.array(*LAGS)).alias("sequence"), F.col(TARGET).alias("label"))


def split_features_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each prepared row as a feature array of the six lags and the label var1_t."""
    return prepare_series(spark, base_dir).select(
        "meter_id", "hour", F.array(*LAGS).alias("features"), F.col(TARGET).alias("label"))


def align_features_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train-row features paired with labels on (meter_id, hour); one-sided rows are dropped."""
    rows = prepared_split(spark, base_dir)
    features = rows.filter(F.col("split") == "train").select("meter_id", "hour", F.array(*LAGS).alias("features"))
    labels = rows.select("meter_id", "hour", F.col(TARGET).alias("label"))
    return features.join(labels, on=["meter_id", "hour"], how="inner").select("meter_id", "hour", "features", "label")


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n prepared rows smallest by (meter_id, hour), meter_id in byte order."""
    return prepare_series(spark, base_dir).orderBy("meter_id", "hour").limit(n)


def meter_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter and day of its hourly grid: grid hours, hours with a mean, energy and peak.

    energy_kwh sums the hourly mean active power over the hours that have one (a mean in kW
    over one hour is that many kWh); peak_kw is the highest hourly mean.
    """
    grid = resample_mean(spark, base_dir)
    return grid.groupBy("meter_id", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("grid_hours"),
        F.count("var1").cast("long").alias("hours_with_data"),
        F.sum("var1").alias("energy_kwh"),
        F.max("var1").alias("peak_kw"))


def meter_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter and hour of day (0-23): hours with a mean, and the mean and highest hourly active
    power, the daily shape a forecaster for that meter should reproduce."""
    h = hourly(spark, base_dir).filter(F.col("var1").isNotNull())
    return h.groupBy("meter_id", F.hour("hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_hours"),
        F.avg("var1").alias("mean_kw"),
        F.max("var1").alias("max_kw"))


def site_demand_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, time zone and local day: metered energy and the highest load its meters reached together.

    Hours without a finite mean are left out.
    """
    means = ts.resample_mean(clean_variables(spark, base_dir), KEYS, VARS)
    return site_demand(means, read_table(spark, base_dir, "meters"))

"""Forecasts of the hours to come, from the last day of each meter, with the error to expect of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import is_finite
from loadlens.operators import forecaster as fc
from loadlens.operators import timeseries as ts
from loadlens.plans import series
from loadlens.sinks.store import write_snapshot

HOURS_BACK = 24
HORIZONS = 6
FEATURES = [f"{name}{ts.lag_suffix(back)}" for back in range(HOURS_BACK, 0, -1) for name in series.VARS]
LAST_VALUE = f"var1{ts.lag_suffix(1)}"
#: Percent of a meter's rows, in time order, that train, and that train or validate; the rest tests.
TRAIN_UNTIL, VALIDATE_UNTIL = 60, 80


def hourly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means of the interpolated readings, where infinite readings count as missing."""
    readings = series.clean_variables(spark, base_dir)
    finite = readings.select("meter_id", "hour", "dt", *[F.when(is_finite(name), F.col(name)).alias(name) for name in series.VARS])
    return ts.resample_mean(ts.interpolate_linear(finite, series.KEYS, "dt", series.VARS, limit=series.INTERPOLATION_LIMIT,
                                                  chunk="hour"), series.KEYS, series.VARS)


def horizon_rows(hourly: DataFrame) -> DataFrame:
    """One row per meter, hour and horizon: the day before the hour, and the load ``label`` at the horizon.

    ``split`` is train, validation or test by the row's place in time.
    """
    framed = ts.frame_supervised(hourly, series.KEYS, series.VARS, n_in=HOURS_BACK, n_out=HORIZONS)
    meter = Window.partitionBy("meter_id")
    place = 100 * F.row_number().over(meter.orderBy("hour")).cast("long")
    n = F.count("*").over(meter)
    split = F.when(place <= TRAIN_UNTIL * n, "train").when(place <= VALIDATE_UNTIL * n, "validation").otherwise("test")
    targets = F.array(*[F.col(f"var1{ts.lead_suffix(ahead)}") for ahead in range(HORIZONS)])
    return (framed.withColumn("split", split).select("meter_id", "hour", "split", *FEATURES, F.posexplode(targets).alias("ahead", "label"))
            .withColumn("horizon", F.col("ahead") + 1).drop("ahead"))


def last_days(hourly: DataFrame) -> DataFrame:
    """Per meter, the features of the hour after its last one; ``hour`` is the last one."""
    last = hourly.groupBy("meter_id").agg(F.max("hour").alias("hour"))
    recent = hourly.join(last.withColumnRenamed("hour", "last"), "meter_id").filter(
        F.col("hour") > F.timestamp_add("HOUR", F.lit(-HOURS_BACK), "last"))
    back = F.timestamp_diff("HOUR", "hour", "last") + 1
    values = [F.max(F.when(back == hours, F.col(name))).alias(f"{name}{ts.lag_suffix(hours)}")
              for hours in range(HOURS_BACK, 0, -1) for name in series.VARS]
    return recent.groupBy("meter_id").agg(F.max("last").alias("hour"), *values)


def _by_model(rows: DataFrame) -> DataFrame:
    """Name rows by meter and horizon, as each pair has a forecaster of its own."""
    return rows.withColumn("meter_id", F.concat_ws("/", "horizon", "meter_id"))


def forecast_next_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter and horizon of 1 to 6 hours: the load forecast for that hour, and the error to expect.

    ``prediction`` is NULL if any value of the last day is missing. ``rmse`` and ``naive_rmse`` (of repeating
    the last value) are over test rows; early stopping looks at validation rows only. Meters without train
    or test rows are left out. The fitted forecasters are stored, and all results come from them as stored.
    """
    hourly = write_snapshot(spark, hourly_means(spark, base_dir), "hourly_means")
    # Framed anew for each use: a stored copy would hold every hourly mean about 900 times.
    rows = horizon_rows(hourly)
    counts = rows.groupBy("meter_id", "horizon").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                                     F.count_if(F.col("split") == "test").alias("n_test"))
    # The forecaster stops early on the rows that it is told to test on.
    seen = rows.filter("split <> 'test'").withColumn("split", F.when(F.col("split") == "train", "train").otherwise("test"))
    fits = write_snapshot(spark, fc.fit_forecasters(_by_model(seen), FEATURES, "label"), "horizon_forecasters")
    tests = rows.filter("split = 'test'")
    scores = (fc.predict_forecasts(_by_model(tests), fits, FEATURES, "label").groupBy("meter_id")
              .agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse")))
    naive = tests.groupBy("meter_id", "horizon").agg(
        F.sqrt(F.avg(F.pow(F.col(LAST_VALUE) - F.col("label"), 2))).alias("naive_rmse"))
    ends = last_days(hourly)
    asked = (ends.na.drop("any", subset=FEATURES).withColumn("label", F.lit(0.0))
             .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(HORIZONS)))))
    ahead = fc.predict_forecasts(_by_model(asked), fits, FEATURES, "label").select("meter_id", "prediction")
    found = scores.join(ahead, "meter_id", "left").withColumnRenamed("meter_id", "model")
    out = (counts.filter("n_train > 0 and n_test > 0").join(naive, ["meter_id", "horizon"]).join(ends.select("meter_id", "hour"), "meter_id")
           .withColumn("model", F.concat_ws("/", "horizon", "meter_id")).join(found, "model"))
    return out.select("meter_id", "horizon", F.timestamp_add("HOUR", "horizon", "hour").alias("hour"), "prediction", "n_train",
                      "n_test", "rmse", "naive_rmse")

"""Energy and joint peak load per site and local day."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.columns import is_finite

#: Names in system zone folders that are no zones.
NOT_ZONES = {"Factory", "localtime", "posixrules"}


def normal_name(name: str, missing: str = "unknown") -> Column:
    """Lower case without outer blanks; ``missing`` for NULL and blank names."""
    trimmed = F.lower(F.trim(F.col(name)))
    return F.when(trimmed != "", trimmed).otherwise(F.lit(missing))


def site_demand(hourly: DataFrame, meters: DataFrame, load: str = "var1") -> DataFrame:
    """Per site, time zone and local day: meters with a value, energy, and the highest joint hour.

    ``hourly`` holds one mean load in kW per meter and UTC hour, so a value is also that hour's kWh.
    Unlisted meters belong to site 'unknown'; a time zone that is no IANA name counts as UTC. Peaks
    are found over UTC hours, so the repeated hour at the end of daylight saving counts as two.
    """
    zone = F.when(F.col("timezone").isin(sorted(available_timezones() - NOT_ZONES)), F.col("timezone"))
    places = meters.select("meter_id", "site", zone.alias("timezone"))
    values = (hourly.filter(is_finite(load)).select("meter_id", "hour", F.col(load).alias("kw"))
              .join(places, on="meter_id", how="left")
              .select("meter_id", "hour", "kw", normal_name("site").alias("site"),
                      F.coalesce("timezone", F.lit("UTC")).alias("timezone"))
              .withColumn("local", F.convert_timezone(F.lit("UTC"), F.col("timezone"), F.col("hour")))
              .withColumn("day", F.to_date("local")))
    keys = ["site", "timezone", "day"]
    per_meter = values.groupBy(*keys, "meter_id").agg(F.sum("kw").alias("kwh"))
    energy = per_meter.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_meters"), F.sum("kwh").alias("energy_kwh"))
    joint = values.groupBy(*keys, "hour", "local").agg(F.sum("kw").alias("kw"))
    # The greatest load, and the earliest hour that reaches it.
    peak = (joint.groupBy(*keys).agg(F.min(F.struct((-F.col("kw")).alias("below"), "hour", "local")).alias("top"))
            .select(*keys, (-F.col("top.below")).alias("peak_kw"), F.col("top.local").alias("peak_hour")))
    return energy.join(peak, on=keys).select(*keys, "n_meters", "energy_kwh", "peak_kw", "peak_hour")

"""Time-series preparation for many series at once.

Every operator takes ``keys`` (the series id columns, e.g. ``["meter_id"]``) and works on all
series in one plan. Nothing here orders a whole series inside one task: row-position work is done
inside hour chunks of a series, and the few facts that cross chunk borders are carried by a small
per-chunk summary table whose size is bounded by the number of hours, not by the number of rows.
After the hourly resample a series has one row per hour, so hour-level windows stay small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import hour_floor, nan_to_null

# The six forecast variables, by position, and the reading measures they come from.
VARIABLES = ["var1", "var2", "var3", "var4", "var5", "var6"]
VARIABLE_MEASURES = ["active_power", "reactive_power", "voltage", "sub_meter_1", "sub_meter_2", "sub_meter_3"]


def exclude_columns(df: DataFrame, exclude: str) -> DataFrame:
    """All columns except ``exclude`` (exact, case-sensitive name), in table order.

    An unknown name returns the frame unchanged. Columns are taken by position, because name
    lookups (and ``DataFrame.drop``) are case-insensitive by default.
    """
    names = df.columns
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(names) if c != exclude])


def nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by NULL in ``columns``; other columns and infinities are kept."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def clean_readings(readings: DataFrame, keys: list[str] | None = None, time: str = "dt",
                   version: str = "received_at", measures: list[str] | None = None) -> DataFrame:
    """Clean readings: NaN as NULL and, per (keys, time), only the latest received row.

    Adds ``hour``, the start of the reading's hour, and hash-partitions by (keys, hour) so the
    dedupe, the chunked interpolation and the hourly aggregate all share one shuffle.
    """
    keys = keys or ["meter_id"]
    measures = measures or VARIABLE_MEASURES
    # Rows without a key or time cannot be placed in a series. Filtering them here, before the
    # shuffle, also keeps both uses of this frame in the interpolation plan identical, so Spark
    # reuses one shuffle instead of scanning and shuffling the readings twice.
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, time]])
    staged = (readings.select(*keys, time, version, *measures)
              .filter(present)
              .withColumn("hour", hour_floor(time))
              .filter(F.col("hour").isNotNull())
              .repartition(*keys, "hour"))
    latest = F.max(F.struct(F.col(version).alias("_v"), *[nan_to_null(c).alias(c) for c in measures]))
    return (staged.groupBy(*keys, "hour", time).agg(latest.alias("_latest"))
            .select(*keys, "hour", time, F.col("_latest._v").alias(version),
                    *[F.col(f"_latest.{c}").alias(c) for c in measures]))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _marked_sql(value: str, pos: str) -> str:
    return f"CASE WHEN {_q(value)} IS NOT NULL THEN named_struct('p', {pos}, 'v', {_q(value)}) END"


def interpolate_linear(df: DataFrame, keys: list[str], order: str, values: list[str],
                       limit: int = 10, chunk: str = "hour") -> DataFrame:
    """Fill NULLs linearly by row position within each series, at most ``limit`` rows into a gap.

    Rows of a series are numbered by ``order`` (unique within a series); times are ignored. For a
    NULL at row i with nearest valid rows a before and b after: no a, or i - a > limit, stays
    NULL; no b carries a's value forward; otherwise v_a + (v_b - v_a)(i - a)/(b - a), the slope
    spanning the whole gap. Infinities count as values and a NaN result is NULL.

    ``chunk`` must be non-decreasing in ``order`` (the hour of the reading). Positions and the
    nearest valid rows are found inside each (keys, chunk) partition with running windows; a
    per-chunk summary (row count, first and last valid row per column) is scanned per series
    to supply offsets and neighbours from other chunks. No window ever spans a whole series.
    The expressions are written as SQL text so that a plan over many columns is built quickly.
    """
    part = ", ".join(_q(c) for c in [*keys, chunk])
    series_part = ", ".join(_q(c) for c in keys)
    o = _q(order)
    up = f"OVER (PARTITION BY {part} ORDER BY {o} ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    down = f"OVER (PARTITION BY {part} ORDER BY {o} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

    x = df.selectExpr("*", f"row_number() {up} AS _lp")
    x = x.selectExpr("*", *[f"last({_marked_sql(v, '_lp')}, true) {up} AS `_prev_{v}`" for v in values],
                     *[f"last({_marked_sql(v, '_lp')}, true) {down} AS `_next_{v}`" for v in values])

    # Per chunk: size, and the first and last valid (local position, value) of each column.
    summary = x.groupBy(*keys, chunk).agg(
        F.expr("count(1)").alias("_n"),
        *[F.expr(f"min({_marked_sql(v, '_lp')})").alias(f"_first_{v}") for v in values],
        *[F.expr(f"max({_marked_sql(v, '_lp')})").alias(f"_last_{v}") for v in values],
    )
    before = f"OVER (PARTITION BY {series_part} ORDER BY {_q(chunk)} ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after = f"OVER (PARTITION BY {series_part} ORDER BY {_q(chunk)} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    summary = summary.selectExpr("*", f"coalesce(sum(_n) {before}, 0) AS _offset")

    def shifted(name: str) -> str:
        return f"CASE WHEN {name} IS NOT NULL THEN named_struct('p', {name}.p + _offset, 'v', {name}.v) END"

    summary = summary.selectExpr(
        *[_q(c) for c in [*keys, chunk]], "_offset",
        *[f"last({shifted(f'_last_{v}')}, true) {before} AS `_carry_prev_{v}`" for v in values],
        *[f"last({shifted(f'_first_{v}')}, true) {after} AS `_carry_next_{v}`" for v in values],
    )

    joined = x.join(summary, on=[*keys, chunk], how="inner")
    filled = {}
    for v in values:
        a_pos = f"coalesce(`_prev_{v}`.p + _offset, `_carry_prev_{v}`.p)"
        a_val = f"(CASE WHEN `_prev_{v}` IS NOT NULL THEN `_prev_{v}`.v ELSE `_carry_prev_{v}`.v END)"
        b_pos = f"coalesce(`_next_{v}`.p + _offset, `_carry_next_{v}`.p)"
        b_val = f"(CASE WHEN `_next_{v}` IS NOT NULL THEN `_next_{v}`.v ELSE `_carry_next_{v}`.v END)"
        pos = "(_lp + _offset)"
        line = (f"{a_val} + ({b_val} - {a_val}) * CAST({pos} - {a_pos} AS DOUBLE) "
                f"/ CAST({b_pos} - {a_pos} AS DOUBLE)")
        value = (f"CASE WHEN {_q(v)} IS NOT NULL THEN {_q(v)} "
                 f"WHEN {a_pos} IS NULL OR {pos} - {a_pos} > {int(limit)} THEN NULL "
                 f"WHEN {b_pos} IS NULL THEN {a_val} ELSE {line} END")
        filled[v] = f"nanvl({value}, CAST(NULL AS DOUBLE)) AS {_q(v)}"
    return joined.selectExpr(*[filled.get(c, _q(c)) for c in df.columns])


def resample_mean(df: DataFrame, keys: list[str], values: list[str], hour: str = "hour") -> DataFrame:
    """Mean of each value per (keys, hour) over rows that have one; NULL when none do.

    Only hours with rows appear; see :func:`dense_hourly_grid` for empty hours. Infinities enter
    the mean; a NaN mean (opposite infinities) counts as missing.
    """
    return df.groupBy(*keys, hour).agg(*[nan_to_null(F.avg(v)).alias(v) for v in values])


def hour_span(hourly: DataFrame, keys: list[str], hour: str = "hour") -> DataFrame:
    """First and last hour of each series."""
    return hourly.groupBy(*keys).agg(F.min(hour).alias("_first"), F.max(hour).alias("_last"))


def dense_hourly_grid(hourly: DataFrame, keys: list[str], values: list[str], hour: str = "hour") -> DataFrame:
    """Every hour from each series' first to last hour, with the hourly values or NULL.

    The grid of a series is generated from its two end points (one row per series before the
    explode), so its cost is the number of hours, never the number of raw rows.
    """
    grid = (hour_span(hourly, keys, hour)
            .select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias(hour)))
    return grid.join(hourly.select(*keys, hour, *values), on=[*keys, hour], how="left")


def lag_suffix(i: int) -> str:
    return f"_t_minus_{i}"


def lead_suffix(i: int) -> str:
    return "_t" if i == 0 else f"_t_plus_{i}"


def _offset_columns(values: list[str], n_in: int, n_out: int) -> list[tuple[str, str, int]]:
    """(output name, variable, offset in hours) from the oldest lag to the furthest lead."""
    cols = []
    for i in range(n_in, 0, -1):
        cols += [(f"{v}{lag_suffix(i)}", v, i) for v in values]
    for i in range(n_out):
        cols += [(f"{v}{lead_suffix(i)}", v, -i) for v in values]
    return cols


def _shifted(value: str, offset: int, w) -> Column:
    if offset == 0:
        return F.col(value)
    return F.lag(value, offset).over(w) if offset > 0 else F.lead(value, -offset).over(w)


def shift_on_grid(grid: DataFrame, keys: list[str], values: list[str], n_in: int, n_out: int,
                  hour: str = "hour") -> DataFrame:
    """Values at offsets -n_in..n_out-1 grid hours for every grid hour (NULL outside the series).

    On a dense grid the k-th previous row is the k-th previous hour. The window holds one row
    per hour of a series, so its size is bounded by the series' span, not its raw volume.
    """
    w = Window.partitionBy(*keys).orderBy(hour)
    cols = _offset_columns(values, n_in, n_out)
    return grid.select(*keys, hour, *[_shifted(v, off, w).alias(name) for name, v, off in cols])


def frame_supervised(hourly: DataFrame, keys: list[str], values: list[str], n_in: int = 1, n_out: int = 1,
                     dropnan: bool = True, hour: str = "hour", grid: DataFrame | None = None) -> DataFrame:
    """Frame an hourly series for supervised learning.

    Columns run from the oldest lag ``v_t_minus_{n_in}`` to the furthest lead ``v_t_plus_{n_out-1}``,
    by variable within each offset. A lag is the previous grid hour, never the previous observed
    row. With ``dropnan`` only rows whose values are all present are kept: the framing then runs
    over complete hours only, and a shifted value counts only when it comes from exactly the
    right hour, so empty hours never need to be materialised.
    """
    cols = _offset_columns(values, n_in, n_out)
    names = [c for c, _, _ in cols]
    if not dropnan:
        base = grid if grid is not None else dense_hourly_grid(hourly, keys, values, hour)
        return shift_on_grid(base, keys, values, n_in, n_out, hour).select(*keys, hour, *names)
    complete = hourly.na.drop("any", subset=values)
    w = Window.partitionBy(*keys).orderBy(hour)
    exprs, checks = [], []
    for off in sorted({o for _, _, o in cols}):
        if off != 0:
            at = _shifted(hour, off, w)
            checks.append(F.coalesce(at == F.timestamp_add("HOUR", F.lit(-off), F.col(hour)), F.lit(False)))
    for name, v, off in cols:
        exprs.append(_shifted(v, off, w).alias(name))
    framed = complete.select(*keys, hour, *exprs, *[c.alias(f"_ok{i}") for i, c in enumerate(checks)])
    for i in range(len(checks)):
        framed = framed.filter(F.col(f"_ok{i}"))
    return framed.select(*keys, hour, *names)


def lag_features(grid: DataFrame, hourly: DataFrame, keys: list[str], values: list[str], n_in: int = 1,
                 hour: str = "hour") -> DataFrame:
    """Every value 1..n_in grid hours earlier, for every grid hour (NULL where absent)."""
    framed = shift_on_grid(grid, keys, values, n_in, 0, hour)
    return framed.select(*keys, hour, *[c for c, _, _ in _offset_columns(values, n_in, 0)])


def lead_targets(grid: DataFrame, hourly: DataFrame, keys: list[str], values: list[str], n_out: int = 2,
                 hour: str = "hour") -> DataFrame:
    """Every value at this hour and the next n_out - 1 grid hours, by offset then variable."""
    framed = shift_on_grid(grid, keys, values, 0, n_out, hour)
    return framed.select(*keys, hour, *[c for c, _, _ in _offset_columns(values, 0, n_out)])


def chronological_split(df: DataFrame, keys: list[str], order: str = "hour", train_num: int = 7,
                        train_den: int = 10) -> DataFrame:
    """Label each series' rows 'train' or 'test' by position: row r of n is test when
    den * r > num * n, in integers (the earlier num/den of rows train).

    Counts are of the rows present, not of hours. The window is over hourly rows of one series,
    so its size is bounded by the series' span in hours.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    r = F.row_number().over(w).cast("long")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("long")
    return df.withColumn("split", F.when(r * train_den > n * train_num, F.lit("test")).otherwise(F.lit("train")))

"""Time-series jobs over each experiment's daily served request count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import timeseries as ts
from meridian.sources.sinks import write_result
from meridian.sources.tables import read_table


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_request_series(read_table(spark, data_dir, "prediction_requests"))


def trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.trend(_series(spark, data_dir))


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.seasonal_patterns(_series(spark, data_dir))


def season_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.season_extremes(_series(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.seasonality_profile(_series(spark, data_dir))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.change_points(_series(spark, data_dir))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.autocorrelation(_series(spark, data_dir))


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.anomalies(_series(spark, data_dir))


def exp_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.exp_smoothing(_series(spark, data_dir)).select("experiment_id", "day", "value", "smoothed")


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.forecast(_series(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.forecast_accuracy(_series(spark, data_dir))


def temporal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: trend, seasonality, change points, cycles, anomalies and forecast accuracy,
    with finding codes.

    The daily series is small (one row per experiment and day) and is
    stored once for the six analyses.
    """
    series = write_result(_series(spark, data_dir), "daily_series")
    key = "experiment_id"
    tr = ts.trend(series).select(key, "points", "slope", "r2", "direction")
    seas = ts.seasonal_patterns(series).groupBy(key).agg(
        F.max("strength").alias("seasonal_strength"), F.sort_array(F.collect_list("period")).alias("seasonal_periods")
    )
    cps = ts.change_points(series).groupBy(key).agg(
        F.count("*").alias("change_points"), F.max("strength").alias("change_strength")
    )
    cyc = ts.autocorrelation(series).groupBy(key).agg(
        F.count("*").alias("cycles"), F.max_by("lag", F.abs(F.col("r"))).alias("strongest_lag")
    )
    an = ts.anomalies(series).groupBy(key).agg(F.count("*").alias("anomalies"), F.max("anomaly_pct").alias("anomaly_pct"))
    acc = ts.forecast_accuracy(series).select(key, F.col("accuracy").alias("forecast_accuracy"))
    out = (
        tr.join(seas, key, "left").join(cps, key, "left").join(cyc, key, "left").join(an, key, "left").join(acc, key, "left")
    )
    out = out.fillna(0, ["change_points", "cycles", "anomalies"]).fillna(0.0, ["anomaly_pct"])
    codes = F.array_compact(
        F.array(
            F.when(F.col("r2") > 0.5, F.lit("strong_trend")),
            F.when(F.col("seasonal_strength") > 0.3, F.lit("seasonality")),
            F.when(F.col("change_strength") > 0.5, F.lit("change_points")),
            F.when(F.col("anomaly_pct") > 10, F.lit("high_anomaly_rate")).when(
                F.col("anomaly_pct") > 5, F.lit("elevated_anomaly_rate")
            ),
            F.when(F.col("forecast_accuracy") > 0.8, F.lit("forecast_reliable")).when(
                F.col("forecast_accuracy") < 0.6, F.lit("forecast_unreliable")
            ),
        )
    )
    return out.withColumn("findings", codes)


# Reference SQL (DuckDB) for the time-series jobs.

DAILY_SERIES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY day) - 1 AS idx,
         count(*) OVER (PARTITION BY experiment_id) AS n
  FROM (SELECT experiment_id, ts::DATE AS day, count(DISTINCT request_id)::DOUBLE AS value
        FROM prediction_requests WHERE status_code = 200 GROUP BY ALL))
WHERE n >= 14
"""

TREND_SQL = f"""
WITH s AS (SELECT *, (day - min(day) OVER (PARTITION BY experiment_id))::DOUBLE AS x FROM ({DAILY_SERIES_SQL})),
g AS (SELECT experiment_id, count(*) AS points, regr_sxx(value, x) AS sxx, regr_syy(value, x) AS syy,
             regr_sxy(value, x) AS sxy, avg(x) AS mx, avg(value) AS my, stddev_pop(value) AS sd FROM s GROUP BY 1),
h AS (SELECT *, sxy / sxx AS slope FROM g)
SELECT experiment_id, points, slope, my - slope * mx AS intercept,
       CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) ELSE 0 END AS r2,
       slope - 1.96 * sqrt(greatest(syy - slope * sxy, 0) / (points - 2) / sxx) AS slope_low,
       slope + 1.96 * sqrt(greatest(syy - slope * sxy, 0) / (points - 2) / sxx) AS slope_high,
       CASE WHEN my <> 0 AND sd / my > 0.5 THEN 'volatile' WHEN abs(slope) < 0.001 THEN 'stable'
            WHEN slope > 0 THEN 'increasing' ELSE 'decreasing' END AS direction
FROM h
"""

SEASONAL_PATTERNS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
k AS (SELECT experiment_id, value, n, 7 AS period, isodow(day) - 1 AS key FROM s
      UNION ALL SELECT experiment_id, value, n, 30, day(day) FROM s
      UNION ALL SELECT experiment_id, value, n, 90, dayofyear(day) % 90 FROM s
      UNION ALL SELECT experiment_id, value, n, 365, dayofyear(day) FROM s),
m AS (SELECT experiment_id, period, key, avg(value) AS m FROM k WHERE n >= 2 * period GROUP BY ALL),
p AS (SELECT experiment_id, period, var_pop(m) AS vm, count(*) AS keys, arg_max(key, (m, -key)) AS peak_key,
             arg_min(key, (m, key)) AS trough_key, max(m) - min(m) AS amplitude FROM m GROUP BY ALL),
t AS (SELECT experiment_id, var_pop(value) AS vv FROM s GROUP BY 1),
r AS (SELECT p.*, CASE WHEN vv > 0 THEN vm / vv ELSE 0 END AS strength FROM p JOIN t USING (experiment_id) WHERE keys >= 3)
SELECT experiment_id, period::INT AS period, strength, peak_key::INT AS peak_key, trough_key::INT AS trough_key, amplitude
FROM r WHERE strength > 0.3
"""

SEASONALITY_PROFILE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
wk AS (SELECT e.experiment_id, d.key, coalesce(avg(s.value), 0) AS m, 'weekly' AS kind
       FROM (SELECT DISTINCT experiment_id FROM s) e CROSS JOIN range(0, 7) d(key)
       LEFT JOIN s ON s.experiment_id = e.experiment_id AND isodow(s.day) - 1 = d.key GROUP BY ALL),
mo AS (SELECT experiment_id, day(day) AS key, avg(value) AS m, 'monthly' AS kind FROM s GROUP BY ALL),
p AS (SELECT experiment_id, kind, var_pop(m) AS vm, count(*) AS keys, arg_max(key, (m, -key)) AS peak_key,
             arg_min(key, (m, key)) AS trough_key, max(m) - min(m) AS amplitude
      FROM (SELECT * FROM wk UNION ALL SELECT * FROM mo) GROUP BY ALL),
t AS (SELECT experiment_id, var_pop(value) AS vv, max(n) AS n FROM s GROUP BY 1),
r AS (SELECT p.*, t.n, CASE WHEN vv > 0 THEN vm / vv ELSE 0 END AS strength FROM p JOIN t USING (experiment_id))
SELECT experiment_id, kind, strength, strength >= 0.3 AS seasonal, peak_key::INT AS peak_key, trough_key::INT AS trough_key,
       amplitude
FROM r WHERE (kind = 'weekly' AND n >= 14) OR (kind = 'monthly' AND n >= 60 AND keys >= 10)
"""

CHANGE_POINTS_SQL = f"""
WITH s AS (SELECT *, least(7, n // 4) AS w, stddev_pop(value) OVER (PARTITION BY experiment_id) AS sd
           FROM ({DAILY_SERIES_SQL})),
d AS (SELECT a.experiment_id, a.day, a.sd,
             avg(b.value) FILTER (WHERE b.idx BETWEEN a.idx AND a.idx + a.w - 1)
             - avg(b.value) FILTER (WHERE b.idx BETWEEN a.idx - a.w AND a.idx - 1) AS delta
      FROM s a JOIN s b ON a.experiment_id = b.experiment_id
      WHERE a.idx >= a.w AND a.idx < a.n - a.w GROUP BY a.experiment_id, a.day, a.sd)
SELECT experiment_id, day, delta, least(1, abs(delta) / (3 * sd)) AS strength FROM d WHERE abs(delta) > 2 * sd
"""

AUTOCORRELATION_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
p AS (SELECT a.experiment_id, l.lag, a.value AS x, b.value AS y
      FROM s a, range(1, 30) l(lag), s b
      WHERE a.n >= 20 AND l.lag <= least(a.n // 3, 30) - 1 AND b.experiment_id = a.experiment_id AND b.idx = a.idx + l.lag),
g AS (SELECT experiment_id, lag, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM p GROUP BY ALL)
SELECT experiment_id, lag::INT AS lag, c / (sx * sy) AS r FROM g WHERE sx > 0 AND sy > 0 AND abs(c / (sx * sy)) > 0.3
"""

ANOMALIES_SQL = f"""
WITH s AS (SELECT *, least(7, n // 3) AS w FROM ({DAILY_SERIES_SQL})),
d AS (SELECT a.experiment_id, a.day, a.value, a.n, avg(b.value) AS expected, stddev_pop(b.value) AS sd
      FROM s a JOIN s b ON a.experiment_id = b.experiment_id AND b.idx BETWEEN a.idx - a.w AND a.idx + a.w
      GROUP BY ALL),
z AS (SELECT *, CASE WHEN sd > 0 THEN (value - expected) / sd END AS z FROM d),
f AS (SELECT *, coalesce(abs(z) > 2.5, false) AS flag FROM z)
SELECT experiment_id, day, value AS actual, expected, z,
       100.0 * sum(flag::INT) OVER (PARTITION BY experiment_id) / n AS anomaly_pct
FROM f QUALIFY flag
"""

EXP_SMOOTHING_SQL = f"""
WITH RECURSIVE s AS ({DAILY_SERIES_SQL}),
r AS (SELECT experiment_id, idx, day, value, value AS smoothed FROM s WHERE idx = 0
      UNION ALL
      SELECT s.experiment_id, s.idx, s.day, s.value, 0.3 * s.value + 0.7 * r.smoothed
      FROM r JOIN s ON s.experiment_id = r.experiment_id AND s.idx = r.idx + 1)
SELECT experiment_id, day, value, smoothed FROM r
"""

_FORECAST_INPUTS_SQL = f"""
WITH RECURSIVE s AS ({DAILY_SERIES_SQL}),
r AS (SELECT experiment_id, idx, day, value, n, value AS sm FROM s WHERE idx = 0
      UNION ALL
      SELECT s.experiment_id, s.idx, s.day, s.value, s.n, 0.3 * s.value + 0.7 * r.sm
      FROM r JOIN s ON s.experiment_id = r.experiment_id AND s.idx = r.idx + 1),
b AS (SELECT experiment_id, regr_slope(value, (idx - (n - 7))::DOUBLE) AS b FROM r WHERE idx >= n - 7 GROUP BY 1),
e AS (SELECT r.experiment_id, avg(abs(r.value - p.sm - b.b)) AS e
      FROM r JOIN r p ON p.experiment_id = r.experiment_id AND p.idx = r.idx - 1 JOIN b ON b.experiment_id = r.experiment_id
      WHERE r.idx >= 7 GROUP BY 1),
l AS (SELECT experiment_id, arg_max(sm, idx) AS s_last, max(day) AS last_day,
             max(sm) FILTER (WHERE idx = n - 8) AS s_back FROM r GROUP BY 1)
"""

FORECAST_SQL = f"""
{_FORECAST_INPUTS_SQL}
SELECT l.experiment_id, h.h::INT AS h, l.last_day + h.h::INT AS day, s_last + b * h.h AS value,
       s_last + b * h.h - 1.96 * e * sqrt(h.h) AS low, s_last + b * h.h + 1.96 * e * sqrt(h.h) AS high
FROM l JOIN b USING (experiment_id) JOIN e USING (experiment_id), range(1, 31) h(h)
"""

FORECAST_ACCURACY_SQL = f"""
{_FORECAST_INPUTS_SQL},
a AS (SELECT r.experiment_id, avg(abs(r.value - (l.s_back + b.b * (r.idx - (r.n - 8))))) AS mae, avg(r.value) AS m
      FROM r JOIN l USING (experiment_id) JOIN b USING (experiment_id) WHERE r.idx >= r.n - 7 GROUP BY 1)
SELECT experiment_id, mae, CASE WHEN m <= 0 THEN 0.5 ELSE greatest(0, 1 - mae / m) END AS accuracy FROM a
"""

"""Learned models over the snapshot history, trained and scored with Spark ML.

Features are built with DataFrame expressions (local hour, weekday, recent
snapshots through per-station windows, the weather of the station's city and
hour), training runs distributed in ``pyspark.ml``, and evaluation uses a
time-based hold-out: a model is fitted on earlier snapshots and judged on later
ones, never on rows it has seen; the one that scores is then fitted on all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.timefmt import local_hour, local_wall_clock
from dockwatch.session import checkpoint_root

LOCAL_TZ = "Europe/Brussels"
HORIZON_HOURS = 24


def _cyclic(hour) -> list:
    a = hour * F.lit(2 * math.pi / 24)
    return [F.sin(a).alias("hour_sin"), F.cos(a).alias("hour_cos")]


def with_weather(status: DataFrame, dimension: DataFrame, weather: DataFrame,
                 tz: str = LOCAL_TZ) -> DataFrame:
    """Snapshots with the stored weather of their station's city and local hour; hours
    without a forecast get 0 mm, the city's mean temperature and ``has_weather`` 0."""
    hour = F.date_trunc("hour", local_wall_clock(F.col("snapshot_at"), tz)).cast("timestamp_ntz")
    s = status.join(dimension.select("station_id", "city", "capacity"), "station_id", "inner") \
              .withColumn("observed_at", hour)
    w = weather.select("city", "observed_at", "temperature_c", "precipitation_mm", "is_rainy")
    city_temp = weather.groupBy("city").agg(F.avg("temperature_c").alias("city_temp"))
    return (s.join(w, ["city", "observed_at"], "left")
            .join(city_temp, "city", "left")
            .withColumns({
                "has_weather": F.col("temperature_c").isNotNull().cast("double"),
                "temperature_c": F.coalesce("temperature_c", "city_temp", F.lit(10.0)),
                "precipitation_mm": F.coalesce("precipitation_mm", F.lit(0.0)),
                "rainy": F.coalesce(F.col("is_rainy"), F.lit(False)).cast("double")}))


def time_split(df: DataFrame, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier ``fraction`` of the time span for training, the rest for evaluation."""
    lo, hi = df.agg(F.min(F.unix_micros("snapshot_at")), F.max(F.unix_micros("snapshot_at"))) \
               .first()
    cut = lo + (hi - lo) * fraction
    return (df.where(F.unix_micros("snapshot_at") <= cut),
            df.where(F.unix_micros("snapshot_at") > cut))


# ------------------------------------------------------------------ empty risk
RISK_FEATURES = ("available_bikes", "occupancy_pct", "hour_sin", "hour_cos", "rainy",
                 "precipitation_mm", "prev_empty", "recent_empty", "bikes_change")


@dataclass
class RiskModel:
    model: PipelineModel
    auc: float
    base_rate: float


def risk_features(status: DataFrame, dimension: DataFrame, weather: DataFrame,
                  tz: str = LOCAL_TZ) -> DataFrame:
    """Per snapshot: current counts, local hour, rain and the station's recent snapshots,
    plus ``label`` = 1 when the station's next snapshot has no bikes (NULL for the last)."""
    w = Window.partitionBy("station_id").orderBy("snapshot_at")
    recent = w.rowsBetween(-3, -1)
    empty = (F.col("available_bikes") == 0).cast("double")
    s = with_weather(status, dimension, weather, tz)
    return s.select(
        "station_id", "snapshot_at", "available_bikes", "occupancy_pct", "rainy",
        "precipitation_mm", *_cyclic(local_hour(F.col("snapshot_at"), tz)),
        F.coalesce(F.lag(empty).over(w), F.lit(0.0)).alias("prev_empty"),
        F.coalesce(F.avg(empty).over(recent), F.lit(0.0)).alias("recent_empty"),
        F.coalesce(F.col("available_bikes") - F.lag("available_bikes").over(w), F.lit(0))
        .cast("double").alias("bikes_change"),
        (F.lead("available_bikes").over(w) == 0).cast("double").alias("label"))


def train_empty_risk(features: DataFrame) -> RiskModel:
    """A model of the whole history, with the AUC on later snapshots of one fitted to the
    earlier ones."""
    labelled = features.where(F.col("label").isNotNull())
    train, test = time_split(labelled)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    base = labelled.agg(F.avg("label")).first()[0] or 0.0
    return RiskModel(pipe.fit(labelled), auc, base)


def empty_risk_model(status: DataFrame, dimension: DataFrame, weather: DataFrame) -> DataFrame:
    """The chance that each station is empty at its next run, scored from its latest
    snapshot, with the hold-out AUC of the model that produced it."""
    checkpoint_root(status.sparkSession)
    feats = risk_features(status, dimension, weather).checkpoint()
    rm = train_empty_risk(feats)
    scored = rm.model.transform(feats.where(F.col("label").isNull()))
    return scored.select("station_id", "snapshot_at", "available_bikes",
                         vector_to_array("probability")[1].alias("empty_risk"),
                         F.lit(rm.auc).alias("holdout_auc"),
                         F.lit(rm.base_rate).alias("train_empty_rate"))


# ----------------------------------------------------------------- availability
FORECAST_FEATURES = ("hour_sin", "hour_cos", "dow", "profile_occ", "station_mean_occ",
                     "temperature_c", "precipitation_mm", "rainy", "has_weather")


@dataclass
class DemandModel:
    model: PipelineModel
    by_hour: DataFrame
    by_station: DataFrame
    overall: float
    rmse: float = math.nan
    baseline_rmse: float = math.nan

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(with_usual(rows, self.by_hour, self.by_station, self.overall))


def _calendar(ts_col, tz: str) -> list:
    local = local_wall_clock(ts_col, tz)
    return [*_cyclic(F.hour(local)), F.dayofweek(F.to_date(local)).cast("double").alias("dow"),
            F.hour(local).alias("local_hour")]


def forecast_features(status: DataFrame, dimension: DataFrame, weather: DataFrame,
                      tz: str = LOCAL_TZ) -> DataFrame:
    s = with_weather(status, dimension, weather, tz)
    return s.select("station_id", "snapshot_at", "capacity", "occupancy_pct", "temperature_c",
                    "precipitation_mm", "rainy", "has_weather",
                    *_calendar(F.col("snapshot_at"), tz))


def with_usual(rows: DataFrame, by_hour: DataFrame, by_station: DataFrame, overall: float,
               own: str | None = None) -> DataFrame:
    """Add the station's mean occupancy, overall and at that local hour.

    Rows that are part of the history name their value in ``own``; it is left out of their
    means, so a model cannot read the answer off them.
    """
    value, one = (F.col(own), F.lit(1)) if own else (F.lit(0.0), F.lit(0))
    return (rows.join(by_hour, ["station_id", "local_hour"], "left")
            .join(by_station, "station_id", "left")
            .withColumn("station_mean_occ", F.coalesce(
                F.try_divide(F.col("station_sum") - value, F.col("station_rows") - one),
                F.lit(overall)))
            .withColumn("profile_occ", F.coalesce(
                F.try_divide(F.col("hour_sum") - value, F.col("hour_rows") - one),
                F.col("station_mean_occ"))))


def fit_demand(history: DataFrame) -> DemandModel:
    """GBT regression of occupancy on calendar, weather and the station's usual occupancy."""
    def totals(prefix: str, *keys: str) -> DataFrame:
        return history.groupBy(*keys).agg(F.sum("occupancy_pct").alias(f"{prefix}_sum"),
                                          F.count("occupancy_pct").alias(f"{prefix}_rows"))

    by_hour, by_station = totals("hour", "station_id", "local_hour"), totals("station", "station_id")
    overall = float(history.agg(F.avg("occupancy_pct")).first()[0] or 0.0)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="occupancy_pct", maxIter=20, maxDepth=5,
                     seed=7)])
    model = pipe.fit(with_usual(history, by_hour, by_station, overall, own="occupancy_pct"))
    return DemandModel(model, by_hour, by_station, overall)


def train_demand(features: DataFrame) -> DemandModel:
    """A model of the whole history, with the error on later snapshots of one fitted to the
    earlier ones, beside the error of each station's own mean."""
    train, test = time_split(features)
    scored = fit_demand(train).predict(test)
    ev = RegressionEvaluator(labelCol="occupancy_pct", metricName="rmse")
    final = fit_demand(features)
    final.rmse = ev.evaluate(scored)
    final.baseline_rmse = ev.evaluate(scored.withColumn("prediction", F.col("station_mean_occ")))
    return final


def demand_forecast(status: DataFrame, dimension: DataFrame, weather: DataFrame,
                    horizon_hours: int = HORIZON_HOURS, tz: str = LOCAL_TZ) -> DataFrame:
    """Occupancy and bikes forecast per station for each of the ``horizon_hours`` hours after
    the newest run of all, with the hold-out RMSE of the model and of the station's mean."""
    checkpoint_root(status.sparkSession)
    feats = forecast_features(status, dimension, weather, tz).checkpoint()
    dm = train_demand(feats)
    newest = status.agg(F.max(F.unix_seconds("snapshot_at"))).first()[0]
    future = (status.select("station_id").distinct().join(dimension.select("station_id", "city", "capacity"), "station_id")
              .select("station_id", "city", "capacity",
                      F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("h"))
              .withColumn("snapshot_at",
                          F.timestamp_seconds(F.lit((newest or 0) // 3600 * 3600)
                                              + F.col("h") * 3600)))
    hour = F.date_trunc("hour", local_wall_clock(F.col("snapshot_at"), tz)).cast("timestamp_ntz")
    w = weather.select("city", "observed_at", F.col("temperature_c").alias("t"),
                       F.col("precipitation_mm").alias("p"), F.col("is_rainy").alias("r"))
    city_temp = weather.groupBy("city").agg(F.avg("temperature_c").alias("city_temp"))
    fut = (future.withColumn("observed_at", hour)
           .join(w, ["city", "observed_at"], "left").join(city_temp, "city", "left")
           .select("station_id", "snapshot_at", "capacity",
                   F.coalesce("t", "city_temp", F.lit(10.0)).alias("temperature_c"),
                   F.coalesce("p", F.lit(0.0)).alias("precipitation_mm"),
                   F.coalesce(F.col("r"), F.lit(False)).cast("double").alias("rainy"),
                   F.col("t").isNotNull().cast("double").alias("has_weather"),
                   *_calendar(F.col("snapshot_at"), tz)))
    pred = dm.predict(fut)
    occ = F.greatest(F.lit(0.0), F.col("prediction"))
    return pred.select("station_id", F.col("snapshot_at").alias("forecast_at"),
                       occ.alias("predicted_occupancy_pct"),
                       (occ * F.col("capacity") / 100).alias("predicted_bikes"),
                       F.lit(dm.rmse).alias("holdout_rmse"),
                       F.lit(dm.baseline_rmse).alias("baseline_rmse"))

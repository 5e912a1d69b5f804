"""Learned models beat a constant predictor on held-out later snapshots of a history with
a daily pattern (made up for the test)."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators import models


def _history(spark, stations=12, hours=24 * 20, seed=11):
    rnd = random.Random(seed)
    start = datetime(2025, 10, 1, tzinfo=timezone.utc)
    rows = []
    for s in range(stations):
        for h in range(hours):
            t = start + timedelta(hours=h, minutes=1)
            local = (t.hour + 2) % 24
            level = 10 + 8 * math.cos((local - 15) / 24 * 2 * math.pi) + rnd.gauss(0, 1.5)
            bikes = 0 if 7 <= local <= 9 and rnd.random() < 0.9 else max(0, round(level))
            rows.append((f"st{s:02d}", "net", t, t, bikes, 0, 20 - min(bikes, 20), True, True,
                         round(bikes / 20 * 100, 1), "healthy" if bikes else "empty"))
    status = spark.createDataFrame(rows, schemas.STATUS_FACT)
    dim = spark.createDataFrame(
        [(f"st{s:02d}", "net", "City", f"S{s}", 50.0, 4.0, 20, start) for s in range(stations)],
        schemas.STATION_DIM)
    weather = spark.createDataFrame([], schemas.WEATHER_FACT)
    return status, dim, weather


def test_empty_risk_beats_chance_on_later_snapshots(spark):
    status, dim, weather = _history(spark)
    rm = models.train_empty_risk(models.risk_features(status, dim, weather))
    assert rm.auc > 0.8
    out = models.empty_risk_model(status, dim, weather)
    assert out.count() == 12
    assert out.where((F.col("empty_risk") < 0) | (F.col("empty_risk") > 1)).count() == 0


def test_forecast_beats_mean_on_later_snapshots_and_covers_horizon(spark):
    status, dim, weather = _history(spark)
    dm = models.train_demand(models.forecast_features(status, dim, weather))
    assert dm.rmse < 0.8 * dm.baseline_rmse
    out = models.demand_forecast(status, dim, weather, horizon_hours=6)
    assert out.count() == 12 * 6
    assert out.where(F.col("predicted_occupancy_pct") < 0).count() == 0

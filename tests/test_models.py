"""Learned and estimated reports checked against brute-force versions and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.reports import models
from ledgerflow.workspace import load
from tests.conftest import data_root


def test_forecast_matches_least_squares(spark):
    records = load(spark, os.path.join(data_root(), "sf0.001"), "revenue_records")
    series = models.monthly_series(records)
    got = models.linear_trend_forecast(series, 3).collect()
    points = {}
    for r in series.collect():
        points.setdefault(r["Category"], []).append((r["t"], r["y"]))
    for row in got:
        ts, ys = zip(*points[row["Category"]])
        if len(ts) > 1:
            slope, intercept = np.polyfit(np.array(ts, float), np.array(ys, float), 1)
        else:
            slope, intercept = 0.0, ys[0]
        t = row["Year"] * 12 + row["Month"] - 1
        assert t > max(ts)
        assert math.isclose(row["forecast_revenue"], intercept + slope * t, rel_tol=1e-6, abs_tol=1e-6)
    assert len(got) == 3 * len(points)


def test_kmeans_assigns_each_product_to_its_nearest_centre(spark):
    records = load(spark, os.path.join(data_root(), "sf0.001"), "revenue_records")
    scored, model = models.kmeans_segments(models.product_features(records), k=3)
    centres = model.stages[-1].clusterCenters()
    rows = scored.select("Product", "features", "segment").collect()
    assert len({r["Product"] for r in rows}) == len(rows)
    for r in rows:
        dists = [float(np.sum((r["features"].toArray() - c) ** 2)) for c in centres]
        assert r["segment"] == int(np.argmin(dists))


def test_rating_model_beats_the_mean_on_held_out_rows(spark):
    # Made-up sales where the rating depends on category and product, plus noise.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        cat = rng.choice(["Home", "Garden", "Audio"])
        prod = f"{cat}-{rng.randint(0, 9)}"
        base = {"Home": 4.2, "Garden": 2.1, "Audio": 3.3}[cat] + (int(prod[-1]) - 4.5) * 0.1
        rating = min(5.0, max(1.0, base + rng.gauss(0, 0.3)))
        rows.append((i, prod, cat, "US", 10.0 + i % 7, 1 + i % 3, rating))
    df = spark.createDataFrame(rows, "Id long, Product string, Category string, Country string, Revenue double, Quantity int, Rating double")
    train, test = df.where(F.col("Id") % 5 != 0), df.where(F.col("Id") % 5 == 0)
    model, prod, overall = models.fit_rating_model(train)
    scored = models.predict_rating(model, prod, overall, test)
    rmse = scored.select(F.sqrt(F.avg((F.col("predicted_rating") - F.col("Rating")) ** 2))).first()[0]
    base = test.select(F.sqrt(F.avg((F.lit(overall) - F.col("Rating")) ** 2))).first()[0]
    assert rmse < 0.5 * base
    assert scored.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).isEmpty()


def test_failure_risk_matches_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1)
    ev = []
    outcomes = {"a": ["COMPLETED", "FAILED", "COMPLETED", "COMPLETED"], "b": ["FAILED", "FAILED"]}
    run = 0
    for name, states in outcomes.items():
        for s in states:
            run += 1
            ev.append((run, 1, 1, name, None, "RUNNING", t0))
            ev.append((run, 1, 1, name, None, s, t0 + dt.timedelta(seconds=20)))
    events = spark.createDataFrame(ev, "run_id bigint, attempt int, step_no int, step_name string, step_ref string, state string, polled_at timestamp")
    requests = spark.createDataFrame(
        [(100, ["a", "b"]), (101, ["a", "zzz"]), (102, [])], "run_id bigint, steps array<string>"
    )
    rates, base = models.step_failure_rates(events)
    got = {r["run_id"]: r["failure_risk"] for r in models.request_failure_risk(requests, rates, base).collect()}
    base_want = 3 / 6
    pa = (1 + 2 * base_want) / (4 + 2)
    pb = (2 + 2 * base_want) / (2 + 2)
    assert math.isclose(got[100], 1 - (1 - pa) * (1 - pb))
    assert math.isclose(got[101], 1 - (1 - pa) * (1 - base_want))
    assert got[102] == 0.0
    # Run 2 is the only failure of "a"; judged by the other three, it is less likely to fail.
    past = spark.createDataFrame([(2, ["a"])], "run_id bigint, steps array<string>")
    own = models.request_failure_risk(past, rates, base, events=events).first()
    assert math.isclose(own["failure_risk"], 2 * base_want / (3 + 2))


def test_segments_hold_more_than_single_products(spark):
    sizes = models.product_kmeans_segments(spark, os.path.join(data_root(), "sf0.01")).groupBy("segment").count().collect()
    assert len(sizes) == 4 and min(r["count"] for r in sizes) >= 10


def test_rating_model_is_no_worse_than_the_mean_on_stored_sales(spark):
    rated = load(spark, os.path.join(data_root(), "sf0.01"), "revenue_records").where("Rating is not null")
    test = F.pmod(F.xxhash64("Id"), F.lit(5)) == 0
    fitted = models.fit_rating_model(rated.where(~test))
    mean = rated.where(~test).agg(F.avg("Rating")).first()[0]
    scored = models.predict_rating(*fitted, rated.where(test))
    error, base = scored.select(*[F.sqrt(F.avg((x - F.col("Rating")) ** 2)) for x in (F.col("predicted_rating"), F.lit(mean))]).first()
    assert error <= 1.001 * base


def test_a_category_that_stopped_selling_gets_no_forecast_for_the_past(spark):
    """Series made up for the test."""
    series = spark.createDataFrame([("old", 100, 5.0), ("old", 101, 6.0), ("new", 150, 1.0)], "Category string, t int, y double")
    months = {(r["Category"], r["Year"] * 12 + r["Month"] - 1) for r in models.linear_trend_forecast(series, 2).collect()}
    assert months == {(c, t) for c in ("old", "new") for t in (151, 152)}


def test_sampled_revenue_is_within_its_standard_error(spark):
    from ledgerflow.reports import sales

    data_dir = os.path.join(data_root(), "sf0.01")
    est = {r["Category"]: r for r in sales.sampled_category_revenue(spark, data_dir, fraction=0.2, seed=5).collect()}
    exact = {
        r["Category"]: r["t"]
        for r in load(spark, data_dir, "revenue_records").groupBy("Category").agg(F.sum("Revenue").alias("t")).collect()
    }
    checked = 0
    for cat, row in est.items():
        if row["sampled_rows"] >= 30 and row["est_stderr"]:
            assert abs(row["est_revenue"] - exact[cat]) <= 4 * row["est_stderr"], cat
            checked += 1
    assert checked >= 3

"""Learned and estimated reports: product segments, revenue forecasts, rating imputation, step risk.

Features are built with DataFrame aggregations; models are Spark ML
estimators or closed-form fits written as aggregates, so training scales with
the cluster and nothing is collected to the driver except model parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import safe_divide
from ledgerflow.operators.shares import join_checked
from ledgerflow.plans.runs import step_final_states
from ledgerflow.workspace import load

SEGMENT_FEATURES = ("revenue", "quantity", "price_per_unit", "avg_rating")


def product_features(records: DataFrame) -> DataFrame:
    """Per product: total revenue, total quantity, revenue per unit and mean rating (NULLs filled with the mean)."""
    g = records.where(F.col("Product").isNotNull()).groupBy("Product").agg(
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.col("Quantity").cast("double")), F.lit(0.0)).alias("quantity"),
        F.avg("Rating").alias("avg_rating"),
    )
    g = g.withColumn("price_per_unit", F.coalesce(safe_divide("revenue", "quantity"), F.lit(0.0)))
    mean_rating = g.select(F.avg("avg_rating")).scalar()
    return g.withColumn("avg_rating", F.coalesce(F.col("avg_rating"), mean_rating, F.lit(0.0)))


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> tuple[DataFrame, object]:
    """Cluster rows on the standardized ``SEGMENT_FEATURES`` with k-means (k-means|| start).

    All but the rating span several powers of ten and count by their logarithm;
    otherwise a few large products would get the segments to themselves.
    """
    logs = {f"_log_{c}": F.signum(c) * F.log1p(F.abs(c)) for c in SEGMENT_FEATURES if c != "avg_rating"}
    features = features.withColumns(logs)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*logs, "avg_rating"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipe.fit(features)
    return model.transform(features), model


def product_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Products grouped into ``k`` segments by revenue, volume, price per unit and rating."""
    scored, _ = kmeans_segments(product_features(load(spark, data_dir, "revenue_records")), k)
    return scored.select("Product", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def monthly_series(records: DataFrame) -> DataFrame:
    """Revenue per (Category, month index) with month index = year * 12 + month - 1."""
    return (
        records.where(F.col("Category").isNotNull() & F.col("Date").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy("Category", (F.year("Date") * 12 + F.month("Date") - 1).alias("t"))
        .agg(F.sum("Revenue").alias("y"))
    )


def linear_trend_forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares line through each category's monthly revenue, for the ``horizon`` months after the last one of all.

    The fit is closed form from per-category sums (n, Σt, Σy, Σt², Σty), one
    aggregate; a category with one month forecasts its level.
    """
    fit = series.groupBy("Category").agg(
        F.count("*").alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t").cast("double") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.coalesce(F.try_divide(F.col("n") * F.col("sty") - F.col("st") * F.col("sy"), denom), F.lit(0.0))
    fit = fit.withColumn("slope", F.when(denom == 0, F.lit(0.0)).otherwise(slope))
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    last = fit.select(F.max("last_t")).scalar()
    ahead = fit.select("Category", "n", "slope", "intercept", F.explode(F.sequence(last + 1, last + horizon)).alias("t"))
    return ahead.select(
        "Category",
        (F.floor(F.col("t") / 12)).cast("int").alias("Year"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int").alias("Month"),
        (F.col("intercept") + F.col("slope") * F.col("t")).alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"),
        F.col("n").alias("history_months"),
    )


def monthly_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Next quarter's monthly revenue per category from a linear trend over its sales history."""
    return linear_trend_forecast(monthly_series(load(spark, data_dir, "revenue_records")), horizon)


def _rating_frame(records: DataFrame) -> DataFrame:
    price = safe_divide(F.col("Revenue"), F.col("Quantity"))
    return records.withColumns(
        {
            "_price": F.log1p(F.greatest(F.coalesce(price, F.lit(0.0)), F.lit(0.0))),
            "_cat": F.coalesce(F.col("Category"), F.lit("(none)")),
            "_country": F.coalesce(F.col("Country"), F.lit("(none)")),
        }
    )


FOLDS = 5


def fit_rating_model(rated: DataFrame, smoothing: float = 20.0):
    """Fit rating on category, country, price and a smoothed product mean rating.

    The product effect is a target encoding: the product's mean rating shrunk
    toward the overall mean by ``smoothing`` pseudo-rows, so rare products lean
    on the overall mean.  While fitting, rows are dealt into ``FOLDS`` and a row's
    product mean comes from the other folds, so it doesn't contain the answer; weights
    that explain too little become zero.  Returns ``(model, product_means, overall_mean)``.
    """
    overall = rated.select(F.avg("Rating")).scalar()
    rated = rated.withColumn("_fold", F.pmod(F.xxhash64(*rated.columns), F.lit(FOLDS)))
    folds = rated.groupBy("Product", "_fold").agg(F.sum("Rating").alias("_fs"), F.count("*").alias("_fn"))
    prod = folds.groupBy("Product").agg(F.sum("_fs").alias("_s"), F.sum("_fn").alias("_n"))

    def shrunk(total, n):
        return (total + F.lit(smoothing) * overall) / (n + F.lit(smoothing))

    others = folds.join(prod, "Product").select("Product", "_fold", shrunk(F.col("_s") - F.col("_fs"), F.col("_n") - F.col("_fn")).alias("_prod_mean"))
    train = join_checked(_rating_frame(rated), others, ["Product", "_fold"], "left").withColumn("_prod_mean", F.coalesce("_prod_mean", overall))
    prod = prod.select("Product", shrunk(F.col("_s"), F.col("_n")).alias("_prod_mean"))
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCols=["_cat", "_country"], outputCols=["_cat_i", "_country_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cat_i", "_country_i"], outputCols=["_cat_v", "_country_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["_cat_v", "_country_v", "_price", "_prod_mean"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="Rating", predictionCol="_pred", regParam=0.03, elasticNetParam=1.0),
        ]
    )
    return pipe.fit(train), prod, overall


def predict_rating(model, prod: DataFrame, overall: float, rows: DataFrame) -> DataFrame:
    """Append ``predicted_rating`` (clipped to 1..5) to ``rows``."""
    frame = join_checked(_rating_frame(rows), prod, "Product", "left").withColumn(
        "_prod_mean", F.coalesce(F.col("_prod_mean"), F.lit(overall))
    )
    scored = model.transform(frame)
    return scored.withColumn("predicted_rating", F.least(F.greatest(F.col("_pred"), F.lit(1.0)), F.lit(5.0)))


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted rating for every sales row without one, learned from the rated rows."""
    records = load(spark, data_dir, "revenue_records")
    model, prod, overall = fit_rating_model(records.where(F.col("Rating").isNotNull()))
    scored = predict_rating(model, prod, overall, records.where(F.col("Rating").isNull()))
    return scored.select("Id", "file_id", "LoadedAt", "Product", "Category", "Country", "Revenue", "Quantity", "predicted_rating")


PRIOR_WEIGHT = 2.0


def _finished_steps(events: DataFrame) -> DataFrame:
    finals = step_final_states(events).where(F.col("final_state").isin("COMPLETED", "FAILED", "CANCELLED"))
    return finals.withColumn("_failed", (F.col("final_state") == "FAILED").cast("int"))


def step_failure_rates(events: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> tuple[DataFrame, object]:
    """Per step name, the smoothed chance that a finished run of it fails.

    Finished means a final state of COMPLETED, FAILED or CANCELLED; the rate is
    ``(failed + prior_weight * base) / (finished + prior_weight)`` with ``base``
    the failure rate over all steps.
    """
    finals = _finished_steps(events)
    base = finals.select(F.avg("_failed")).scalar()
    g = finals.groupBy("step_name").agg(F.sum("_failed").alias("failed"), F.count("*").alias("finished"))
    rate = (F.col("failed") + F.lit(prior_weight) * base) / (F.col("finished") + F.lit(prior_weight))
    return g.withColumn("fail_rate", rate), base


def request_failure_risk(
    requests: DataFrame, rates: DataFrame, base: float, threshold: float = 0.5, events: DataFrame | None = None
) -> DataFrame:
    """Per run request: expected failing steps and the chance that at least one step fails.

    Steps are treated as independent; an unseen step gets the base rate.  With the
    ``events`` that gave the rates, a request's own outcomes are taken out of them, so
    that past requests are judged by the others.
    """
    entries = requests.select("run_id", F.explode("steps").alias("step_name"))
    j = join_checked(entries, rates.select("step_name", "failed", "finished", "fail_rate"), "step_name", "left")
    if events is not None:
        own = _finished_steps(events).groupBy("run_id", "step_name").agg(F.sum("_failed").alias("_own"), F.count("*").alias("_n"))
        others = (F.col("failed") - F.col("_own") + PRIOR_WEIGHT * base) / (F.col("finished") - F.col("_n") + PRIOR_WEIGHT)
        j = j.join(own, ["run_id", "step_name"], "left").withColumn("fail_rate", F.coalesce(others, "fail_rate"))
    j = j.withColumn("fail_rate", F.coalesce(F.col("fail_rate"), F.lit(base)))
    per = j.groupBy("run_id").agg(
        F.sum("fail_rate").alias("expected_failures"),
        F.sum(F.log1p(-F.least(F.col("fail_rate"), F.lit(1.0 - 1e-12)))).alias("_log_ok"),
    )
    out = requests.select("run_id", F.size("steps").alias("steps")).join(per, "run_id", "left")
    risk = F.lit(1.0) - F.exp(F.coalesce(F.col("_log_ok"), F.lit(0.0)))
    return out.select(
        "run_id",
        F.col("steps").cast("int"),
        F.coalesce(F.col("expected_failures"), F.lit(0.0)).alias("expected_failures"),
        risk.alias("failure_risk"),
        (risk > threshold).alias("risky"),
    )


def step_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each run request has a failing step, from past step outcomes."""
    events = load(spark, data_dir, "step_events")
    rates, base = step_failure_rates(events)
    return request_failure_risk(load(spark, data_dir, "run_requests"), rates, base, events=events)

"""Models learned from the marts with Spark MLlib (distributed training)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.sources.store import store_rows

DIRECTION_SPLIT = "2024-01-01"


def next_month_direction_model(forward: DataFrame, split: str | dt.date = DIRECTION_SPLIT, seed: int = 7) -> DataFrame:
    """Logistic model of next month's direction from this month's volume and price signals.

    Trains on rows before `split` and scores every row from `split` on, so no
    scored row influences training.  Features: the volume ratio and the
    month's return (missing values imputed with training medians, then
    standardised) and one-hot spike category and price pattern.
    """
    cut = F.lit(str(split)).cast("date")
    features = forward.select(
        "monthly_metric_id", "ticker", "month_date",
        F.col("next_1m_positive").cast("int").alias("label"),
        F.col("volume_ratio_to_6m_avg").cast("double").alias("ratio"),
        F.col("current_month_return").cast("double").alias("ret"),
        F.coalesce("volume_spike_category", F.lit("none")).alias("category"),
        F.coalesce("volume_price_pattern", F.lit("none")).alias("pattern"),
    )
    data = store_rows(features, "direction-features")
    train = data.where(F.col("month_date") < cut).withColumn("label_d", F.col("label").cast("double"))
    score = data.where(F.col("month_date") >= cut)
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["ratio", "ret"], outputCols=["ratio_i", "ret_i"], strategy="median"),
            StringIndexer(inputCols=["category", "pattern"], outputCols=["category_ix", "pattern_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["category_ix", "pattern_ix"], outputCols=["category_v", "pattern_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["ratio_i", "ret_i"], outputCol="numeric", handleInvalid="keep"),
            StandardScaler(inputCol="numeric", outputCol="numeric_s", withMean=True, withStd=True),
            VectorAssembler(inputCols=["numeric_s", "category_v", "pattern_v"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score.withColumn("label_d", F.col("label").cast("double")))
    return scored.select(
        "monthly_metric_id", "ticker", "month_date", "label",
        vector_to_array("probability")[1].alias("p_positive"),
    )


def next_month_volatility(volatility: DataFrame, split: str | dt.date = DIRECTION_SPLIT) -> DataFrame:
    """Forecast each ticker's volatility in the following month by linear regression on logarithms.

    Features are this month's deviation, its means over the ticker's last three
    months and over all months so far, and the mean of all tickers this month.
    Trains on rows whose following month lies before `split` and scores every
    row from `split` on.  Without any row to train on, no change is expected.
    """
    cut = F.lit(str(split)).cast("date")
    by_month = Window.partitionBy("ticker").orderBy("month_date")
    level = F.log(F.greatest(F.col("daily_return_stddev"), F.lit(1e-6)))
    months = volatility.select("ticker", "month_date", F.col("daily_return_stddev").alias("current_stddev"), level.alias("level"))
    following = F.lead(F.struct("month_date", "current_stddev", "level")).over(by_month)
    rows = months.select(
        "*",
        F.avg("level").over(by_month.rowsBetween(-2, 0)).alias("recent"),
        F.avg("level").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("usual"),
        F.when(following["month_date"] == F.add_months("month_date", 1), following).alias("next"),
    )
    market = months.groupBy("month_date").agg(F.avg("level").alias("market"))
    data = store_rows(rows.join(market, "month_date").where(F.col("level").isNotNull()), "volatility-features")
    train = data.where((F.add_months("month_date", 1) < cut) & F.col("next").isNotNull()).withColumn("label", F.col("next.level"))
    score = data.where(F.col("month_date") >= cut)
    if train.isEmpty():
        predicted = score.withColumn("prediction", F.col("level"))
    else:
        features = VectorAssembler(inputCols=["level", "recent", "usual", "market"], outputCol="features")
        predicted = Pipeline(stages=[features, LinearRegression(regParam=1e-4)]).fit(train).transform(score)
    return predicted.select("ticker", "month_date", "current_stddev", F.col("next.current_stddev").alias("next_stddev"), F.exp("prediction").alias("predicted_stddev"))


PROFILE_FEATURES = ["high_vol_frequency", "avg_volatility", "volatility_of_volatility", "avg_monthly_return", "avg_sharpe_ratio", "avg_monthly_price_range"]


def volatility_profile_clusters(profile: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster tickers by their standardised volatility profile with k-means.

    One row per profiled ticker with its cluster, the cluster's size and mean
    top-decile frequency, and the ticker's distance to its cluster centre.
    Clusters are numbered by mean top-decile frequency, highest first, so the
    most persistently volatile group is cluster 0.  With fewer distinct profiles
    than `k` there are fewer clusters, and none without profiles.
    """
    cols = PROFILE_FEATURES
    features = profile.select("ticker", "sector", "industry", *[F.col(c).cast("double").alias(c) for c in cols])
    data = store_rows(features, "profile-features")
    if data.isEmpty():
        return data.select(
            "ticker", "sector", "industry", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("cluster_size"),
            F.lit(0.0).alias("cluster_high_vol_frequency"), *cols, F.lit(0.0).alias("distance"),
        )
    imputed = [f"{c}_i" for c in cols]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="raw_cluster", k=k, seed=seed, solver="row"),
        ]
    )
    model = pipeline.fit(data)
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(data)
    spark = profile.sparkSession
    centre_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centres)]
    centre_df = spark.createDataFrame(centre_rows, "raw_cluster int, centre array<double>")
    with_dist = assigned.join(F.broadcast(centre_df), "raw_cluster").withColumn(
        "distance",
        F.sqrt(F.aggregate(
            F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0), lambda acc, x: acc + x,
        )),
    )
    stats = with_dist.groupBy("raw_cluster").agg(
        F.count("*").alias("cluster_size"), F.avg("high_vol_frequency").alias("cluster_high_vol_frequency")
    )
    order = stats.withColumn(
        "cluster", (F.row_number().over(Window.orderBy(F.desc("cluster_high_vol_frequency"), "raw_cluster")) - 1).cast("int")
    )
    return with_dist.join(order, "raw_cluster").select(
        "ticker", "sector", "industry", "cluster", "cluster_size", "cluster_high_vol_frequency",
        *cols, "distance",
    )

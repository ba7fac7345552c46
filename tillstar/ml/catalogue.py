"""Catalogue models: product category classification and category demand forecasting."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import in_hash_sample
from tillstar.functions.measures import zero_if_null
from tillstar.functions.times import truncate_to_day
from tillstar.marts.grains import CATEGORY, PURCHASED_AT, purchased_lines, with_category
from tillstar.session import checkpoint
from tillstar.sources.declared import PRODUCTS
from tillstar.sources.raw import RawTables

HOLDOUT_SIXTEENTHS = 3
FIRST_FORECAST_WEEK = date(2023, 10, 2)
TREND_WEEKS = 26
# Weekly exponential decay factor used when computing a category's share of all sales.
SHARE_DECAY = 0.93


def missing_category_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict a category for each uncategorised product from its seven numeric features.

    Three in sixteen categorised products are held out of training and also returned, with their actual
    category, for evaluation. The model is Gaussian naive Bayes on the log-transformed features;
    null or zero values are imputed with the mean.
    """
    feature_cols = [name for name in PRODUCTS.values if name != CATEGORY]
    products = checkpoint(
        RawTables.open(spark, raw_dir)
        .current(PRODUCTS, *PRODUCTS.values)
        .withColumns({name: F.log(name) for name in feature_cols})
        .withColumn(
            "asked",
            F.col(CATEGORY).isNull() | in_hash_sample("product_id", HOLDOUT_SIXTEENTHS),
        )
    )
    is_training = ~F.col("asked")
    summary = products.filter(is_training).agg(
        F.min(CATEGORY),
        F.max(CATEGORY),
        *[zero_if_null(F.avg(name)) for name in feature_cols]
    )
    min_category, max_category, *feature_means = summary.first()
    if min_category == max_category:
        predictions = products.filter("asked").withColumn(
            "predicted_category", F.lit(min_category).cast("string")
        )
    else:
        imputed = products.fillna(dict(zip(feature_cols, feature_means)))
        features_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(imputed)
        label_indexer = StringIndexer(inputCol=CATEGORY, outputCol="label").fit(
            features_df.filter(is_training)
        )
        model = NaiveBayes(modelType="gaussian").fit(
            label_indexer.transform(features_df.filter(is_training))
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        )
        predictions = label_decoder.transform(
            model.transform(features_df.filter("asked"))
        )
    return predictions.select(
        "product_id", F.col(CATEGORY).alias("actual_category"), "predicted_category"
    )


def category_demand_forecast(
    spark: SparkSession,
    raw_dir: str,
    first_week: date = FIRST_FORECAST_WEEK,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Forecast each category's weekly units from the sales before ``first_week``, alongside the actual units.

    Individual categories are too noisy to show a trend, so a linear trend is fitted to the last half year of
    total sales and allocated top-down by each category's recency-weighted share.
    """
    raw = RawTables.open(spark, raw_dir)
    week = F.col("week")
    weekly_sales = checkpoint(
        with_category(purchased_lines(raw, "product_id"), raw)
        .filter(F.col(CATEGORY).isNotNull())
        .groupBy(
            CATEGORY,
            F.floor(F.datediff(truncate_to_day(PURCHASED_AT), F.lit(first_week)) / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(F.count("*").alias("units"))
    )
    history = weekly_sales.filter(week < 0)
    intercept, slope = _recent_trend(history)
    weighted_units = F.sum(F.col("units") * F.pow(F.lit(SHARE_DECAY), -week))
    share = zero_if_null(F.try_divide("weight", history.agg(weighted_units).scalar()))
    return (
        history.groupBy(CATEGORY)
        .agg(weighted_units.alias("weight"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1))))
        .join(weekly_sales, [CATEGORY, "week"], "left")
        .select(
            CATEGORY,
            F.date_add(F.lit(first_week), week * 7).alias("week_start"),
            zero_if_null("units").alias("actual_units"),
            (share * F.greatest(intercept + slope * week, F.lit(0.0))).alias(
                "forecast_units"
            ),
        )
    )


def _recent_trend(history: DataFrame) -> tuple[float, float]:
    """Return the intercept at week 0 and the slope of total weekly units. Gaps after the first sale are zero-filled."""
    first_week = F.greatest(F.min("week"), F.lit(-TREND_WEEKS))
    calendar = history.agg(
        F.explode(F.sequence(first_week, F.lit(-1))).alias("week")
    ).withColumn("units", F.lit(0))
    recent_sales = history.filter(F.col("week") >= -TREND_WEEKS).select("week", "units")
    totals = (
        recent_sales.union(calendar).groupBy("week").agg(F.sum("units").alias("units"))
    )
    intercept = F.coalesce(F.regr_intercept("units", "week"), F.avg("units"))
    return tuple(
        totals.agg(intercept, zero_if_null(F.regr_slope("units", "week"))).first()
    )

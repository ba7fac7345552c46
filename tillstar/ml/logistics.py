"""Shipping models, trained on orders before a cutoff date and applied to orders on or after it."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null
from tillstar.functions.times import days_between
from tillstar.marts.grains import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    get_purchases_with_customer,
)
from tillstar.ml.common import (
    CUTOFF,
    NUM_HASHED_FEATURES,
    SHIPPING_LANE_FEATURES,
    before,
    get_single_class_probability,
    with_shipping_lane,
)
from tillstar.operators.joins import skew_join, union_all
from tillstar.session import checkpoint
from tillstar.sources.declared import ORDER_ITEMS, PRODUCTS
from tillstar.sources.raw import RawTables

# Smoothing strength: at this many orders, a seller's history has the same weight as the global prior.
SELLER_PRIOR_ORDERS = 4
# Volumetric weight divisor that carriers use to price bulky parcels.
CUBIC_CM_PER_KG = 6000


def late_delivery_risk(
    spark: SparkSession, raw_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each delivered order's late-delivery ``risk`` as of purchase time, with the actual outcome.

    Late orders are rare, but every order has a delivery time. The job therefore predicts log delivery days per
    order and seller from the shipping lane, month, promised lead time and seller history. The slowest seller
    determines the slack before the promised date, and a logistic regression maps that slack to a probability.
    """
    raw = RawTables.open(spark, raw_dir)
    order_sellers = (
        raw.current(ORDER_ITEMS, "seller_id")
        .select("order_id", "seller_id")
        .dropna()
        .distinct()
    )
    orders = get_purchases_with_customer(
        raw, ESTIMATED_DELIVERY_DATE, DELIVERED_AT
    ).dropna(subset=[ESTIMATED_DELIVERY_DATE, DELIVERED_AT])
    actual_days, promised_days = (
        F.greatest(days_between(PURCHASED_AT, end), F.lit(0))
        for end in (DELIVERED_AT, ESTIMATED_DELIVERY_DATE)
    )
    orders_without_seller = orders.join(
        order_sellers.select("order_id").distinct(), "order_id", "left_anti"
    )
    examples = with_shipping_lane(
        union_all(
            [
                skew_join(order_sellers, orders, "order_id", "inner"),
                orders_without_seller,
            ]
        ),
        raw,
    ).select(
        "order_id",
        "seller_id",
        *SHIPPING_LANE_FEATURES,
        F.month(PURCHASED_AT).cast("string").alias("month"),
        F.log1p(promised_days + 0.5).alias("deadline"),
        F.when(before(PURCHASED_AT, cutoff), F.log1p(actual_days)).alias("label"),
        (days_between(ESTIMATED_DELIVERY_DATE, DELIVERED_AT) > 0).alias("is_late"),
    )
    predictions = _fit_predict_ridge(
        examples, [*SHIPPING_LANE_FEATURES, "month", "deadline"]
    )
    is_train = F.col("label").isNotNull()
    residual = F.col("label") - F.col("prediction")
    seller_stats = (
        predictions.filter(is_train)
        .groupBy("seller_id")
        .agg(F.sum(residual).alias("excess"), F.count("*").alias("orders"))
    )
    # Leave-one-out encoding: exclude each training order from its seller's statistics to avoid target leakage.
    seller_effect = (F.col("excess") - zero_if_null(residual)) / (
        F.col("orders") - is_train.cast("int") + SELLER_PRIOR_ORDERS
    )
    slack = F.col("deadline") - F.col("prediction") - zero_if_null(seller_effect)
    order_slack = checkpoint(
        skew_join(predictions, seller_stats, "seller_id")
        .groupBy("order_id", "is_late", is_train.alias("past"))
        .agg(F.min(slack).alias("room"))
    )
    risk = _fit_late_risk_curve(order_slack.filter("past"))
    return order_slack.filter(~F.col("past")).select(
        "order_id", "is_late", risk.alias("risk")
    )


def freight_estimate(
    spark: SparkSession, raw_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict freight from parcel weight, volume and shipping lane for order items with a positive freight charge.

    The target is log-transformed, which makes lane effects multiplicative and reduces the influence of outliers.
    """
    raw = RawTables.open(spark, raw_dir)
    dimension_cols = ("product_length_cm", "product_height_cm", "product_width_cm")
    length, height, width = (F.col(name).cast("double") for name in dimension_cols)
    weight_kg = F.col("product_weight_g") / 1000
    volumetric_kg = length * height * width / CUBIC_CM_PER_KG
    billable_weights = raw.current(
        PRODUCTS, "product_weight_g", *dimension_cols
    ).select("product_id", F.abs(F.greatest(weight_kg, volumetric_kg)).alias("kg"))
    orders = get_purchases_with_customer(raw).select(
        "order_id", PURCHASED_AT, "customer_state"
    )
    order_items = raw.current(
        ORDER_ITEMS, "product_id", "seller_id", "freight_value"
    ).filter(F.col("freight_value") > 0)
    log_weight = F.log1p(zero_if_null("kg"))
    size_features = {
        "size": log_weight,
        "size_squared": log_weight * log_weight,
        "unmeasured": F.col("kg").isNull(),
    }
    examples = with_shipping_lane(
        skew_join(
            skew_join(order_items, billable_weights, "product_id"),
            orders,
            "order_id",
            "inner",
        ),
        raw,
    ).select(
        *ORDER_ITEMS.key,
        "freight_value",
        *SHIPPING_LANE_FEATURES,
        *[feature.alias(name) for name, feature in size_features.items()],
        F.when(before(PURCHASED_AT, cutoff), F.log("freight_value")).alias("label"),
    )
    predictions = _fit_predict_ridge(
        examples, [*SHIPPING_LANE_FEATURES, *size_features]
    )
    return predictions.filter(F.col("label").isNull()).select(
        *ORDER_ITEMS.key,
        "freight_value",
        F.exp("prediction").alias("predicted_freight"),
    )


def _fit_late_risk_curve(historical_orders: DataFrame) -> Column:
    """Fit a logistic regression on ``room`` (slack) and return the late-delivery probability as an expression.

    The sigmoid is built manually because ``model.transform`` fails in Spark 4.1 once the session has observed a write.
    """
    train_df = historical_orders.select(
        array_to_vector(F.array("room")).alias("features"),
        F.col("is_late").cast("double").alias("label"),
    )
    constant_probability = get_single_class_probability(train_df)
    if constant_probability is not None:
        return F.lit(constant_probability)
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
    return 1 / (
        1 + F.exp(-model.intercept - float(model.coefficients[0]) * F.col("room"))
    )


def _fit_predict_ridge(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit a ridge regression on the rows with a ``label`` and add a ``prediction`` to every row.

    Predictions are clipped to the range of the labels.
    """
    examples = checkpoint(examples)
    min_label, max_label = examples.agg(
        zero_if_null(F.min("label")), zero_if_null(F.max("label"))
    ).first()
    if min_label == max_label:
        return examples.withColumn("prediction", F.lit(min_label))
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    hashed_df = hasher.transform(examples)
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        hashed_df.filter(F.col("label").isNotNull())
    )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    return model.transform(hashed_df).withColumn("prediction", clipped_prediction)

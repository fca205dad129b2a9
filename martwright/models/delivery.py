"""Predict, at purchase time, an order's delivery time and whether it will miss its estimated delivery date.

Both models are linear in a few order features. Sellers and destinations are target-encoded as their mean
delay in the training data instead of one-hot encoded, so model size is independent of the number of
sellers and unseen sellers can still be scored.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.operators.joins import lookup
from martwright.plans.sales import DELIVERY_DAYS
from martwright.plans.silver import Silver
from martwright.reports.geography import build_shipments
from martwright.reports.orders import IS_LATE, get_dated_orders
from martwright.storage.scratch import materialize

# Mean delays are shrunk towards zero by adding this many pseudo-observations with no delay.
PRIOR_DELIVERIES = 5
RIDGE_PENALTY = 1e-5
# Larger exponents overflow a double.
_MAX_EXPONENT = 709

# Predicates that select each model's labelled training orders.
HAS_DELIVERY_DAYS = "delivery_days >= 0"
HAS_LATE_LABEL = "is_late IS NOT NULL"

# Aggregates over an order's shipments; all are known at purchase time.
FEATURES = {
    "farthest": "sqrt(max(distance_km))",
    "farthest_km": "max(distance_km) / 1000",
    "mean_distance": "sqrt(avg(distance_km))",
    "promised": "log1p(max(if(promised_days < 0, 0, promised_days)))",
    "items": "log1p(sum(item_count))",
    "freight_per_item": "log1p(abs(sum(double(freight))) / sum(item_count))",
    "seller_delay": "avg(seller_id_delay)",
    "slowest_seller_delay": "max(seller_id_delay)",
    "destination_delay": "avg(customer_state_delay)",
}


def build_order_features(
    silver: Silver, cutoff: date, label_condition: str
) -> DataFrame:
    """Materialize one row per order with its ``FEATURES``, its labels, and training and scoring flags.

    Training orders (``is_history``) were purchased and delivered before ``cutoff`` and satisfy ``label_condition``.
    """
    orders = get_dated_orders(silver).selectExpr(
        "order_id",
        "customer_id",
        "datediff(date(order_estimated_delivery_date), date(order_purchase_timestamp)) AS promised_days",
        f"date(order_purchase_timestamp) >= DATE '{cutoff}' AS is_scored",
        f"{DELIVERY_DAYS} AS delivery_days",
        f"{IS_LATE} AS is_late",
        f"NOT is_scored AND date(order_delivered_customer_date) < DATE '{cutoff}' AND {label_condition} AS is_history",
    )
    base_shipments = materialize(build_shipments(orders, silver), "shipments")
    residuals = shipments = _with_delay_residual(base_shipments)
    for key in ("seller_id", "customer_state"):
        delay_stats = residuals.groupBy(key).agg(
            *aliased_columns(delay_sum="sum(delay)", deliveries="count(delay)")
        )
        # Exclude the shipment's own delay (leave-one-out) to avoid target leakage in training.
        encoded_delay = f"(delay_sum - coalesce(delay, 0)) / (deliveries - int(delay IS NOT NULL) + {PRIOR_DELIVERIES})"
        shipments = lookup(
            shipments, delay_stats, key, spread_by=["order_id"], like=base_shipments
        ).selectExpr(
            "* EXCEPT (delay_sum, deliveries)",
            f"coalesce({encoded_delay}, 0) AS {key}_delay",
        )
    per_order = shipments.groupBy(
        "order_id", "is_history", "is_scored", "delivery_days", "is_late"
    )
    return materialize(per_order.agg(*aliased_columns(**FEATURES)), "order-features")


def predict_delivery_days(features: DataFrame) -> DataFrame:
    """Predict delivery days for each scored order. Fitting on a log scale targets the median, not the mean."""
    scored = _fit_and_score(
        features, "log1p(if(delivery_days >= 0, delivery_days, NULL))", "gaussian", 0.0
    )
    days_expr = f"expm1(least(greatest(prediction, 0), {_MAX_EXPONENT}))"
    return scored.selectExpr(
        "order_id", "delivery_days", f"{days_expr} AS predicted_days"
    )


def predict_lateness(features: DataFrame) -> DataFrame:
    """Predict each scored order's probability of late delivery with logistic regression."""
    scored = _fit_and_score(features, "double(is_late)", "binomial", 0.5)
    return scored.selectExpr("order_id", "is_late", "prediction AS late_probability")


def _with_delay_residual(shipments: DataFrame) -> DataFrame:
    """Add ``delay``: a training shipment's residual from regressing log delivery days on square-root distance."""
    regression_df = shipments.selectExpr(
        "*",
        "if(is_history AND delivery_days >= 0, log1p(delivery_days), NULL) AS took",
        "sqrt(distance_km) AS way",
    )
    regression_stats = regression_df.selectExpr(
        "avg(took)", "regr_avgx(took, way)", "regr_slope(took, way)"
    ).first()
    mean_y, mean_x, slope = (value or 0.0 for value in regression_stats)
    return regression_df.selectExpr(
        "*",
        f"took - {mean_y!r}d - coalesce((way - {mean_x!r}d) * {slope!r}d, 0) AS delay",
    )


def _fit_and_score(
    features: DataFrame, label: str, family: str, default_prediction: float
) -> DataFrame:
    """Fit a GLM to ``label`` and add ``prediction`` to the scored orders, imputing missing features with training means."""
    training_df = (
        features.filter("is_history")
        .selectExpr("*", f"{label} AS label")
        .filter("label IS NOT NULL")
    )
    scoring_df = features.filter("is_scored")
    mean_exprs = [f"avg({name})" for name in FEATURES]
    min_label, max_label, *means = training_df.selectExpr(
        "min(label)", "max(label)", *mean_exprs
    ).first()
    if min_label == max_label:
        return scoring_df.selectExpr(
            "*",
            f"{default_prediction if min_label is None else min_label!r}d AS prediction",
        )

    fill_values = {name: mean or 0.0 for name, mean in zip(FEATURES, means)}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    estimator = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(assembler.transform(training_df.fillna(fill_values)))
    return model.transform(assembler.transform(scoring_df.fillna(fill_values)))

"""Logistic regression for an interpretable baseline and for score calibration."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.scores import log_loss
from ebbwatch.model.scaling import (
    collect_scales,
    compute_scaler_statistics,
    standardise,
)
from ebbwatch.schemas import DOUBLE, FEATURE_COLUMNS, STRING, build_schema
from ebbwatch.session import checkpoint_dataframe, run_in_parallel, create_dataframe

_COEFFICIENT_SCHEMA = build_schema(term=STRING, coefficient=DOUBLE)
_CALIBRATION_SCHEMA = build_schema(
    model_id=STRING,
    slope=DOUBLE,
    intercept=DOUBLE,
    log_loss_before=DOUBLE,
    log_loss_after=DOUBLE,
)


def fit_baseline(users: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on standardised features; return its weights and intercept.

    The objective is the mean log loss plus ``l2_penalty`` times the sum of squared weights. If only
    one class is present there is no minimum, and all coefficients are null.
    """
    terms = [*FEATURE_COLUMNS, "intercept"]
    coefficients = [None] * len(terms)
    labelled = checkpoint_dataframe(users.select(*FEATURE_COLUMNS, "churn"))
    if labelled.agg(F.min("churn") < F.max("churn")).first()[0]:
        scales = collect_scales(compute_scaler_statistics(labelled))
        # MLlib multiplies the sum of squared weights by half of ``regParam``.
        regression = LogisticRegression(
            labelCol="churn",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-10,
            maxIter=500,
        )
        fitted = regression.fit(
            standardise(labelled, scales).select("features", "churn")
        )
        coefficients = [*fitted.coefficients.toArray(), fitted.intercept]
    return create_dataframe(
        users.sparkSession, zip(terms, coefficients), _COEFFICIENT_SCHEMA
    )


def fit_calibrations(scored: DataFrame) -> DataFrame:
    """Fit a logistic calibration (Platt scaling) of the log-odds for each ``model_id``.

    If a score threshold separates the classes, or a class is missing, there is no unique finite
    solution and the slope and intercept are null.
    """
    scores = checkpoint_dataframe(scored.select("model_id", "log_odds", "churn"))
    log_odds = F.col("log_odds")
    churn = F.col("churn")
    churned = F.when(churn == 1, log_odds)
    retained = F.when(churn == 0, log_odds)
    overlap = (F.min(churned) < F.max(retained)) & (F.min(retained) < F.max(churned))
    model_stats = scores.groupBy("model_id").agg(
        F.avg(log_loss(log_odds, churn)).alias("loss"), overlap.alias("labels_overlap")
    )

    def calibrate(stats: Row) -> tuple:
        if not stats.labels_overlap:
            return stats.model_id, None, None, stats.loss, None
        model_scores = scores.filter(F.col("model_id") == stats.model_id)
        # This estimator uses Newton steps, so it needs few passes even when the loss is very flat.
        regression = GeneralizedLinearRegression(
            labelCol="churn", family="binomial", maxIter=100
        )
        fitted = regression.fit(
            model_scores.withColumn("features", array_to_vector(F.array(log_odds)))
        )
        slope = float(fitted.coefficients[0])
        intercept = fitted.intercept
        (loss,) = model_scores.agg(
            F.avg(log_loss(slope * log_odds + intercept, churn))
        ).first()
        return stats.model_id, slope, intercept, stats.loss, min(loss, stats.loss)

    spark = scored.sparkSession
    return create_dataframe(
        spark,
        run_in_parallel(spark, calibrate, model_stats.collect()),
        _CALIBRATION_SCHEMA,
    )

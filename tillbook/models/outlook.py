"""Predict customer churn and spend over the next six months.

Both models use customer features at three snapshot dates. They train on the earliest, whose label
window ends where the test window begins, evaluate on the middle one, and predict as of the latest
purchase.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log1p,
    var_pop,
    when,
)

from tillbook import rules
from tillbook.functions.columns import alias_columns
from tillbook.functions.dates import elapsed_days
from tillbook.functions.measures import total
from tillbook.models.evaluation import Backtest
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.retention import latest_purchase
from tillbook.operators.sales import aggregate_sales
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import write_table

HORIZON_DAYS = rules.CHURN_DAYS
# Snapshot offsets (the ``vantage`` column), in full days before the latest purchase.
NOW = 0
TEST = HORIZON_DAYS
TRAINING = 2 * HORIZON_DAYS

# Model features as SQL expressions over the columns of :func:`build_customer_features`.
FEATURES = {
    "silence": f"least(silent_days / {HORIZON_DAYS}, 2)",
    "log_silence": "log1p(silent_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_visits": "ln(visits)",
    "log_recent_visits": "log1p(recent_visits)",
    "single_visit": "double(visits = 1)",
    "missed_visits": "log1p(silent_days * visits / (tenure_days - silent_days + 60))",
    "log_visit_value": "log1p(double(past_sales) / visits)",
}
SALES_PREDICTION_COLUMNS = ("predicted_sales", "expected_sales")
RIDGE_PENALTY = 0.003
CHURN_MODEL = "churn_model"
SPEND_MODEL = "spend_model"
# Clipped spend model output. The upper bound exceeds any realistic amount and keeps expm1 finite.
_CLIPPED_LOG_SALES = "least(greatest(prediction, 0), 80)"

log = logging.getLogger(__name__)


def aggregate_visits(lines: DataFrame) -> DataFrame:
    """Sum ``sales`` by customer and ``days_ago`` (24-hour periods before the latest purchase)."""
    days_ago = elapsed_days("invoice_date", latest_purchase(lines))
    dated_lines = drop_nulls(lines, "invoice_date").withColumn("days_ago", days_ago)
    return aggregate_sales(dated_lines, "customer_id", "days_ago")


def build_customer_features(lines: DataFrame) -> DataFrame:
    """Build one feature row per snapshot (``vantage``) and customer seen by that date.

    The aggregates are materialized. ``actual_sales`` is the label: sales in the next six months.
    Every other column, and so every feature, depends only on lines at or before the snapshot.
    """
    is_past = expr("age >= 0")
    is_recent = expr(f"age BETWEEN 0 AND {HORIZON_DAYS - 1}")
    past_age = when(is_past, col("age"))
    snapshots = (
        aggregate_visits(lines)
        .withColumn("vantage", explode(lit([NOW, TEST, TRAINING])))
        .withColumn("age", expr("days_ago - vantage"))
        .groupBy("vantage", "customer_id")
        .agg(
            F.min(past_age).alias("silent_days"),
            F.max(past_age).alias("tenure_days"),
            count_if(is_past).alias("visits"),
            count_if(is_recent).alias("recent_visits"),
            total("sales", where=is_past).alias("past_sales"),
            total("sales", where=is_recent).alias("recent_sales"),
            total("sales", where=expr(f"age BETWEEN -{HORIZON_DAYS} AND -1")).alias(
                "actual_sales"
            ),
        )
        .filter("visits > 0")
    )
    return materialize(snapshots).withColumns(
        {name: expr(sql) for name, sql in FEATURES.items()}
    )


def _fit_glm(train_df: DataFrame, label: Column, family: str) -> PipelineModel:
    """Fit a generalised linear model, which takes only a few aggregation passes.

    Two low-weight pseudo-observations, labelled 0 and 1, act as a prior. They keep the fit defined
    when there is too little history for training data, and are negligible otherwise.
    """
    observed = train_df.select(
        *FEATURES, *alias_columns(label=label.cast("double"), weight=lit(1.0))
    )
    prior = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        *alias_columns(
            **dict.fromkeys(FEATURES, lit(0.0)), label="id", weight=lit(0.01)
        )
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = Pipeline(stages=[assembler, regression]).fit(observed.unionByName(prior))
    if model.stages[-1].summary.numIterations >= regression.getMaxIter():
        log.warning(
            "the %s fit has not converged in %d passes", family, regression.getMaxIter()
        )
    return model


def _add_sales_prediction_stage(
    model: PipelineModel, train_df: DataFrame
) -> PipelineModel:
    """Append ``predicted_sales`` and ``expected_sales`` stages to a model of ln(1 + sales).

    ``predicted_sales`` inverts the log transform and estimates typical spend. Its sum greatly
    underestimates total sales because spend is right-skewed. ``expected_sales`` is the mean spend
    of training rows with a similar prediction, made non-decreasing by isotonic regression.
    """
    sales_sql = f"round({_CLIPPED_LOG_SALES}, 1) AS level, expm1({_CLIPPED_LOG_SALES}) AS predicted_sales"
    inverse_log = SQLTransformer(statement=f"SELECT *, {sales_sql} FROM __THIS__")
    bins = inverse_log.transform(model.transform(train_df)).groupBy("level")
    bin_means = bins.agg(avg(col("actual_sales").cast("double")), count("*"))
    prior = train_df.sparkSession.sql(
        "SELECT 0D AS level, 0D AS label, 0.01D AS weight"
    )
    calibrator = IsotonicRegression(
        featuresCol="level", weightCol="weight", predictionCol="expected_sales"
    )
    return PipelineModel(
        [
            *model.stages,
            inverse_log,
            calibrator.fit(materialize(prior.union(bin_means))),
        ]
    )


def _area_under_roc(test_df: DataFrame, score_col: str) -> float:
    scored = test_df.selectExpr(
        f"double({score_col}) AS rawPrediction", "churned AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored)


def predict_churn(lines: DataFrame, output_dir: str) -> Backtest:
    """Model the probability that an active customer makes no purchase in the next six months.

    Saves the model as ``churn_model`` and scores for currently active customers as
    ``churn_scores``. The backtest compares ROC AUC with a recency-only baseline.
    """
    active = build_customer_features(lines).filter(col("silent_days") < HORIZON_DAYS)
    active = active.withColumn("churned", expr("int(actual_sales = 0)"))
    model = _fit_glm(
        active.filter(col("vantage") == TRAINING), col("churned"), "binomial"
    )
    model.write().overwrite().save(f"{output_dir}/{CHURN_MODEL}")

    scored = model.transform(active).withColumnRenamed("prediction", "probability")
    current_df = scored.filter(col("vantage") == NOW).select(
        "customer_id", "probability"
    )
    write_table(current_df, output_dir, "churn_scores")

    test_df = scored.filter(col("vantage") == TEST)
    has_both_classes = test_df.select("churned").distinct().count() == 2
    metrics = {
        name: _area_under_roc(test_df, score_col) if has_both_classes else None
        for name, score_col in (
            ("model_auc", "probability"),
            ("silence_auc", "silent_days"),
        )
    }
    predictions = test_df.select("customer_id", "churned", "probability")
    return Backtest(predictions, metrics).report(output_dir, "churn")


def predict_spend(lines: DataFrame, output_dir: str) -> Backtest:
    """Model each customer's sales over the next six months, using ln(1 + sales) as the label.

    Saves the model as ``spend_model`` and the forecast as ``spend_predictions``. The backtest
    compares mean squared error with two baselines: the best constant and the previous six months'
    sales. It also compares expected and actual total sales.
    """
    features = build_customer_features(lines)
    label = log1p("actual_sales")
    train_df = features.filter(col("vantage") == TRAINING)
    model = _add_sales_prediction_stage(_fit_glm(train_df, label, "gaussian"), train_df)
    model.write().overwrite().save(f"{output_dir}/{SPEND_MODEL}")

    predicted = expr(_CLIPPED_LOG_SALES)
    scored = model.transform(features)
    current_df = scored.filter(col("vantage") == NOW).select(
        "customer_id", *SALES_PREDICTION_COLUMNS
    )
    write_table(current_df, output_dir, "spend_predictions")

    test_df = scored.filter(col("vantage") == TEST)
    metrics = alias_columns(
        model_error=avg((predicted - label) ** 2),
        constant_error=var_pop(label),
        repeat_error=avg((log1p("recent_sales") - label) ** 2),
        expected_total=F.sum("expected_sales"),
        actual_total=F.sum("actual_sales").cast("double"),
    )
    predictions = test_df.select(
        "customer_id", "past_sales", "actual_sales", "predicted_sales"
    )
    return Backtest(predictions, test_df.agg(*metrics).first().asDict()).report(
        output_dir, "spend"
    )


def score_with_saved_models(lines: DataFrame, model_dir: str) -> DataFrame:
    """Score the current customer snapshot with the saved churn and spend models.

    Returns ``SALES_PREDICTION_COLUMNS`` for all customers and ``churn_probability`` for active ones.
    """
    churn_model, spend_model = (
        PipelineModel.load(f"{model_dir}/{name}") for name in (CHURN_MODEL, SPEND_MODEL)
    )
    current_df = build_customer_features(lines).filter(col("vantage") == NOW)
    churn_scores = (
        churn_model.transform(current_df)
        .withColumnRenamed("prediction", "chance")
        .drop("features")
    )
    return spend_model.transform(churn_scores).selectExpr(
        "customer_id",
        "recent_sales",
        *SALES_PREDICTION_COLUMNS,
        f"IF(silent_days < {HORIZON_DAYS}, chance, NULL) AS churn_probability",
    )

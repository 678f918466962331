"""Train, save, apply and evaluate the logistic regression models used for risk scoring."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ordering import (
    RunningAggregate,
    range_partition,
    with_running_aggregates,
)
from tillbook.functions import array_of, exprs
from tillbook.models.convergence import report_fit
from tillbook.sources.releases import Release
from tillbook.sources.workspace import discard, materialize

RIDGE_PENALTY = 1e-4
MAX_PASSES = 25

# Floating-point sums across partitions vary slightly between runs; rounding keeps the scores reproducible.
SCORE_DECIMALS = 6


def _feature_array(features: Sequence[str]) -> str:
    return array_of(f"double({feature})" for feature in features)


def train(
    train_df: DataFrame, features: Sequence[str], label: str, release: Release
) -> None:
    """Fit a logistic regression and save the `model` and its `fit` report to `release`.

    `label` is a boolean SQL expression, and `features` are SQL expressions that must never be null. The solver is
    iteratively reweighted least squares, which needs only a few passes over the data. Laplace smoothing adds one
    positive and one negative example, so a model can be fitted even if no outcome has been observed yet.
    """
    observed = train_df.selectExpr(
        f"{_feature_array(features)} AS features", f"double({label}) AS label"
    )
    smoothing_rows = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(features)}) AS features", "double(id) AS label"
    )
    training_rows = materialize(observed.union(smoothing_rows))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, maxIter=MAX_PASSES
    )
    model = regression.fit(
        training_rows.withColumn("features", array_to_vector("features"))
    )
    model.save(release.path_of("model"))
    report_fit(release, model.summary.numIterations, MAX_PASSES)
    discard(training_rows)


def with_probability(
    df: DataFrame, features: Sequence[str], model_path: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the probability predicted by the model saved at `model_path`."""
    vectorized = df.withColumn(
        "features", array_to_vector(F.expr(_feature_array(features)))
    )
    predictions = GeneralizedLinearRegressionModel.load(model_path).transform(
        vectorized
    )
    return predictions.selectExpr(
        *df.columns, f"round(prediction, {SCORE_DECIMALS}) AS {output_column}"
    )


def evaluate_rankings(
    df: DataFrame, label: str, rankings: Mapping[str, str]
) -> DataFrame:
    """Compute ROC AUC, mean score and positive rate for each named score, given the boolean `label` column.

    The AUC is exact, and tied scores get half credit.
    """
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in rankings.items()
    )
    counts = exprs(
        f"count_if({label}) AS positives",
        f"count_if(NOT {label}) AS negatives",
        "sum(score) AS scores",
    )
    metrics = exprs(
        "sum(positives + negatives) AS scored",
        "sum(positives) / sum(positives + negatives) AS outcome_share",
        "sum(scores) / sum(positives + negatives) AS mean_score",
        "try_divide(sum(positives * (below + negatives / 2)), double(sum(positives)) * sum(negatives)) AS roc_auc",
    )
    scored = df.selectExpr(
        label, f"stack({len(rankings)}, {stack_args}) AS (ranking, score)"
    )
    thresholds = range_partition(
        scored.groupBy("ranking", "score").agg(*counts), ["ranking"], ["score"]
    )
    ranked = with_running_aggregates(
        thresholds, ["ranking"], ["score"], below=RunningAggregate("sum", "negatives")
    )
    return ranked.groupBy("ranking").agg(*metrics)

"""Shared helpers for model jobs: fitting linear regressions and saving models with their predictions and metrics."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.jobs.context import Run
from hazeline.runtime import run_concurrently

log = logging.getLogger(__name__)

# Unless settings.clock is set, models train on the hours before this cutoff and are evaluated on the rest.
DEFAULT_CUTOFF = datetime(2025, 11, 1)


def fit_linear_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    weight: Column,
    ridge: float,
) -> PipelineModel:
    """Fit weighted least squares in a single pass over the data using the normal equations."""
    regression = LinearRegression(solver="normal", regParam=ridge, weightCol="weight")
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(
        train_df.select(*feature_cols, target.alias("label"), weight.alias("weight"))
    )


def linear_prediction_expr(model: PipelineModel, with_intercept: bool = True) -> Column:
    """Express a :func:`fit_linear_regression` model's prediction as column arithmetic, so it stays within codegen."""
    assembler, regression = model.stages
    terms = (
        F.col(name) * float(coefficient)
        for name, coefficient in zip(assembler.getInputCols(), regression.coefficients)
    )
    return sum(terms, F.lit(float(regression.intercept) if with_intercept else 0.0))


def commit_model_outputs(
    ctx: Run,
    name: str,
    model: PipelineModel | None,
    predictions_df: DataFrame,
    metrics_df: DataFrame,
) -> DataFrame:
    """Write ``<name>_model``, ``<name>_predictions`` and the single-row ``<name>_quality`` in one commit."""
    with ctx.warehouse.commit(name) as commit:
        run_concurrently(
            ctx.spark,
            lambda: commit.replace(f"{name}_predictions", predictions_df),
            lambda: commit.replace(f"{name}_quality", metrics_df),
            lambda: model and model.save(commit.new_file(f"{name}_model", "pipeline")),
        )
    log.info("%s: %s", name, commit.read(f"{name}_quality").first().asDict())
    return commit.read(f"{name}_predictions")

"""Saving, loading and applying the death-risk models.

A model is saved to a new version folder (pipeline plus the training feature
means) and published through a pointer, like the tables, so scoring never
reads a half-written model.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


from .plans import risk
from .sources.sinks import _read_pointer, _write_pointer


def _save(spark: SparkSession, model: PipelineModel, means: dict[str, float], root: str) -> str:
    version = f"v-{uuid.uuid4().hex}"
    model.write().save(f"{root}/{version}/pipeline")
    rows = [(f, means[f], i) for i, f in enumerate(risk.FEATURES)]
    spark.createDataFrame(rows, "feature string, mean double, position int") \
        .coalesce(1).write.parquet(f"{root}/{version}/feature_means")
    _write_pointer(spark, root, version)
    return f"{root}/{version}"


def _fit_saved(spark: SparkSession, features: DataFrame, pipeline, root: str):
    train = risk.labelled(features)
    model = risk.fit(pipeline, train)
    means = risk.feature_means(train)
    model_dir = _save(spark, model, means, root)
    train_auc = risk.auc(risk.score(model, train))
    return model, model_dir, train_auc


def train_logistic(spark: SparkSession, features: DataFrame, root: str) -> DataFrame:
    model, _, train_auc = _fit_saved(spark, features, risk.logistic_pipeline(), root)
    return risk.logistic_coefficients(spark, model, train_auc)


def train_boosted_trees(spark: SparkSession, features: DataFrame, root: str) -> DataFrame:
    model, _, train_auc = _fit_saved(spark, features, risk.boosted_trees_pipeline(), root)
    return risk.tree_importances(spark, model, train_auc)


def ensure_logistic(spark: SparkSession, features: DataFrame, root: str) -> str:
    """Folder of the current saved logistic model, training one if none exists."""
    version = _read_pointer(spark, root)
    if version is not None:
        return f"{root}/{version}"
    _, model_dir, _ = _fit_saved(spark, features, risk.logistic_pipeline(), root)
    return model_dir


def attribution_from_saved(spark: SparkSession, model_dir: str, features: DataFrame) -> DataFrame:
    model = PipelineModel.load(f"{model_dir}/pipeline")
    coefs = dict(zip(risk.FEATURES, model.stages[-1].coefficients.toArray().tolist()))
    means = {r["feature"]: r["mean"] for r in
             spark.read.parquet(f"{model_dir}/feature_means").collect()}
    return risk.attribution(features, coefs, means)




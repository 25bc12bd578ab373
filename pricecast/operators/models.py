"""Model kinds: features and estimator chosen together as one MLlib pipeline.

``linear`` scales the numeric inputs (mean and sample deviation) and appends
the one-hot category; the tree kinds use the raw inputs and the one-hot
category.  Fitting the pipeline fits the indexer, scaler and estimator as
one unit, so a fitted model scores new rows without extra preparation.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pricecast.operators.trees import estimator_for
from pricecast.schema import NUMERIC_FEATURES

MODEL_KINDS = ("linear", "forest", "boosted")


def model_pipeline(kind: str | Estimator, label: str = "price", category: str = "category", numeric: list[str] = NUMERIC_FEATURES) -> Pipeline:
    """Unfitted pipeline of feature stages and estimator for ``kind``.

    ``kind`` may be an own estimator, which gets the features of the tree kinds.  Categories that
    training has not seen share one extra index, so scoring never fails on them, and one category is
    enough.
    """
    indexer = StringIndexer(inputCol=category, outputCol="category_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCol="category_index", outputCol="category_vec")
    if kind == "linear":
        numeric_vec = VectorAssembler(inputCols=numeric, outputCol="numeric")
        scaler = StandardScaler(inputCol="numeric", outputCol="scaled", withMean=True, withStd=True)
        assembler = VectorAssembler(inputCols=["scaled", "category_vec"], outputCol="features")
        estimator = LinearRegression(featuresCol="features", labelCol=label)
        return Pipeline(stages=[numeric_vec, scaler, indexer, encoder, assembler, estimator])
    if isinstance(kind, Estimator) or kind in ("forest", "boosted"):
        assembler = VectorAssembler(inputCols=numeric + ["category_vec"], outputCol="features")
        return Pipeline(stages=[indexer, encoder, assembler, estimator_for(kind, label)])
    raise ValueError(f"unknown model kind {kind!r}; expected one of {MODEL_KINDS}")


def fit_model(train: DataFrame, kind: str | Estimator, label: str = "price") -> PipelineModel:
    """Fit the features and estimator of ``kind`` on ``train``."""
    return model_pipeline(kind, label).fit(train)

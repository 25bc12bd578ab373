"""Boosted trees as a fitted pipeline stage that can be saved and loaded."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.boosted_steps import TreeEnsemble, _predicted

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BoostedModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Reads the vector ``features`` and adds ``prediction``."""

    nodes = Param(Params._dummy(), "nodes", "feature, cut, gain and value of the nodes of all trees, and the number of features")

    def __init__(self, fitted: TreeEnsemble | None = None) -> None:
        super().__init__()
        if fitted is not None:
            # JSON has no infinity, which stands for nodes that are not split.
            arrays = (fitted.feature, np.nan_to_num(fitted.cut), fitted.gain, fitted.value)
            self._set(nodes=[*(a.tolist() for a in arrays), fitted.n_features])

    @property
    def ensemble(self) -> TreeEnsemble:
        """The trees as arrays."""
        *arrays, n_features = self.getOrDefault(self.nodes)
        return TreeEnsemble(*map(np.array, arrays), n_features)

    @property
    def trees(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Feature, cut and value of the nodes of each tree."""
        found = self.ensemble
        return list(zip(found.feature, found.cut, found.value))

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gain of all splits."""
        return Vectors.dense(self.ensemble.importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        found = self.ensemble
        arrays = found.feature, found.cut, found.value

        @F.pandas_udf("double")
        def predict(features):
            return features.__class__(_predicted(np.stack(features.to_numpy()).T, *arrays) if len(features) else [], dtype=float)

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(F.col(self.getFeaturesCol()))))

"""The density-adaptive nearest-neighbour classifier as a Spark ML estimator.

``AdaptiveKNNClassifier(baseK=3, maxK=20).fit(train)`` keeps a reference to the
training points (the model is lazy: a nearest-neighbour model is its training data);
``model.transform(queries)`` adds the chosen ``k`` and the ``prediction`` to every valid
query row. Points whose features are NULL, hold a NULL or have another length than most
training points are invalid and left out on both sides. Fitting a training set without valid
points fails, as does transforming with no training points.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.neighbors import adaptive_knn, valid_points


class _AdaptiveKNNParams(Params):
    baseK = Param(Params._dummy(), "baseK", "neighbours used to measure local density",
                  typeConverter=TypeConverters.toInt)
    maxK = Param(Params._dummy(), "maxK", "largest neighbour count a query may use",
                 typeConverter=TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> feature column",
                        typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column of the training points",
                     typeConverter=TypeConverters.toString)
    idCol = Param(Params._dummy(), "idCol", "unique id column", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(baseK=3, maxK=20, featuresCol="features", labelCol="label", idCol="point_id")


class AdaptiveKNNClassifier(Estimator, _AdaptiveKNNParams):
    """Estimator: density-adaptive, distance-weighted k-nearest-neighbour voting."""

    @keyword_only
    def __init__(self, *, baseK: int = 3, maxK: int = 20, featuresCol: str = "features",
                 labelCol: str = "label", idCol: str = "point_id") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> AdaptiveKNNModel:
        train = dataset.select(
            F.col(self.getOrDefault("idCol")).alias("point_id"),
            F.col(self.getOrDefault("featuresCol")).cast("array<double>").alias("features"),
            F.col(self.getOrDefault("labelCol")).cast("string").alias("label"),
        ).where(F.col("label").isNotNull())
        dims = train.where(F.col("features").isNotNull()).agg(F.mode(F.size("features"))).first()[0]
        if dims is None:
            raise ValueError("cannot fit on an empty training set")
        model = AdaptiveKNNModel(train.where(valid_points(train, dims)), dims)
        return self._copyValues(model)


class AdaptiveKNNModel(Model, _AdaptiveKNNParams):
    """Model: classifies each query row against the training points it was fitted on."""

    def __init__(self, train: DataFrame | None = None, dims: int = 0) -> None:
        super().__init__()
        self._train = train
        self._dims = dims

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._train is None:
            raise ValueError("the model has no training points")
        id_col = self.getOrDefault("idCol")
        queries = dataset.select(
            F.col(id_col).alias("point_id"),
            F.col(self.getOrDefault("featuresCol")).cast("array<double>").alias("features"))
        queries = queries.where(valid_points(queries, self._dims))
        pred = adaptive_knn(self._train, queries, self.getOrDefault("baseK"), self.getOrDefault("maxK"))
        return dataset.join(pred.withColumnRenamed("point_id", id_col), id_col)

"""Spark ML stages that wrap the operators for chaining, fitting and saving in a `Pipeline`.

Image stages read and write the `image` column, and vector stages the `features` column, unless
overridden by `inputCol` and `outputCol`. A stage outputs null for rows it cannot process;
downstream stages propagate nulls, and estimators skip them.
"""

from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sqrt, when

from pixelmill.functions import images
from pixelmill.functions.labels import is_valid_class
from pixelmill.functions.vectors import best_class, is_valid_vector, with_intercept
from pixelmill.layout import (
    N_CLASSES,
    PATCH_SIZE,
    PATCH_VARIANCE_OFFSET,
    POOLING_WINDOWS,
    RECTIFIER_THRESHOLD,
    STANDARD_SHAPE,
    ImageShape,
    Windows,
)
from pixelmill.operators.centers import nearest_center
from pixelmill.operators.convolution import (
    FilterBank,
    Patches,
    PooledResponses,
    response_maps,
)
from pixelmill.operators.featurizers import GrayPixels, StoredVectors, feature_vectors
from pixelmill.operators.kmeans import (
    DEFAULT_CLUSTERS,
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    fit_kmeans,
)
from pixelmill.operators.linear import (
    LinearModel,
    class_scores,
    class_targets,
    solve_ridge,
    finite_class_scores,
)
from pixelmill.operators.moments import compute_moments
from pixelmill.operators.scaling import Scaler
from pixelmill.operators.whitening import Whitener
from pixelmill.runtime import cache_scope


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


def _array_param(name: str, doc: str) -> Param:
    """Create a Param that stores a numeric array as nested lists, which serialize losslessly."""
    return Param(
        Params._dummy(), name, doc, lambda values: np.asarray(values, float).tolist()
    )


class _Stage(HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keyword arguments and merges all inherited `defaults`."""

    defaults: ClassVar[dict] = {}

    def __init__(self, **kwargs):
        super().__init__()
        for base in reversed(type(self).__mro__):
            self._setDefault(**vars(base).get("defaults", {}))
        self._set(**kwargs)

    def _array(self, name: str) -> np.ndarray | None:
        values = self.getOrDefault(name)
        return None if values is None else np.array(values)


class _ColumnStage(Transformer, _Stage):
    """Base transformer that applies a single expression to the input column."""

    defaults: ClassVar[dict] = {"inputCol": "image", "outputCol": "image"}

    def _expression(self, input_col: Column) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), self._expression(col(self.getInputCol()))
        )


class _HasFilters(_Stage):
    filters = _array_param("filters", "one row of weights per filter, in pixel order")
    bias = _array_param("bias", "added to each filter's responses")
    patchSize = _param("patchSize", "height and width of a filter")
    varianceOffset = _param(
        "varianceOffset", "regularizes patch normalization; None turns it off"
    )
    whiteningMean = _array_param(
        "whiteningMean", "subtracted from each normalized patch"
    )
    whiteningMatrix = _array_param(
        "whiteningMatrix", "multiplies each centered patch, if set"
    )
    defaults: ClassVar[dict] = {
        "bias": None,
        "whiteningMean": None,
        "whiteningMatrix": None,
        "patchSize": PATCH_SIZE,
        "varianceOffset": PATCH_VARIANCE_OFFSET,
    }

    def _bank(self) -> FilterBank:
        patches = Patches(
            self.getOrDefault("patchSize"), self.getOrDefault("varianceOffset")
        )
        bank = FilterBank(self._array("filters"), patches, self._array("bias"))
        mean = self._array("whiteningMean")
        matrix = self._array("whiteningMatrix")
        return bank if matrix is None else Whitener(0, mean, matrix).fold_into(bank)


class _HasThreshold(_Stage):
    threshold = _param("threshold", "how strong a response must be to count")
    defaults: ClassVar[dict] = {"threshold": RECTIFIER_THRESHOLD}


class _HasWindows(_Stage):
    poolSize = _param("poolSize", "height and width of a pooling window")
    poolStride = _param("poolStride", "distance between pooling windows")
    defaults: ClassVar[dict] = {
        "poolSize": POOLING_WINDOWS.size,
        "poolStride": POOLING_WINDOWS.stride,
    }

    def _windows(self) -> Windows:
        return Windows(self.getOrDefault("poolSize"), self.getOrDefault("poolStride"))


class _HasScaler(_Stage):
    mean = _array_param("mean", "subtracted from each feature")
    scale = _array_param("scale", "multiplies each centered feature")
    defaults: ClassVar[dict] = {"mean": None, "scale": None}

    def _scaler(self) -> Scaler | None:
        mean = self._array("mean")
        return None if mean is None else Scaler(mean, self._array("scale"))


class CheckImage(_ColumnStage):
    """Replaces malformed images with null. Use before other image stages on unvalidated input."""

    def _expression(self, input_col: Column) -> Column:
        return images.null_if_malformed(input_col)


class ToGray(_ColumnStage):
    """Converts RGB images to grayscale (luminance)."""

    def _expression(self, input_col: Column) -> Column:
        return images.to_gray(input_col)


class Convolve(_ColumnStage, _HasFilters):
    """Convolves images of any size, producing one response channel per filter."""

    def _expression(self, input_col: Column) -> Column:
        bank = self._bank()
        return response_maps(when(bank.accepts(input_col), input_col), bank)


class Rectify(_ColumnStage, _HasThreshold):
    """Splits each channel into its thresholded positive and negative parts."""

    floor = _param("floor", "the smallest output value")
    defaults: ClassVar[dict] = {"floor": 0.0}

    def _expression(self, input_col: Column) -> Column:
        return images.rectify(
            input_col, self.getOrDefault("threshold"), self.getOrDefault("floor")
        )


class Pool(_ColumnStage, _HasWindows):
    """Reduces each window of each channel to one value. Custom functions cannot be saved."""

    perValue = _param(
        "perValue", "a Column function applied to each value; the identity if unset"
    )
    reducer = _param(
        "reducer", "a Column function of a window's array; the sum if unset"
    )
    defaults: ClassVar[dict] = {"perValue": None, "reducer": None}

    def _expression(self, input_col: Column) -> Column:
        mapper = self.getOrDefault("perValue")
        reducer = self.getOrDefault("reducer")
        return images.pool(input_col, self._windows(), mapper, reducer)


class Flatten(_ColumnStage):
    """Flattens an image with any number of channels into a feature vector."""

    defaults: ClassVar[dict] = {"outputCol": "features"}

    def _expression(self, input_col: Column) -> Column:
        return images.flatten(input_col)


class AddIntercept(_ColumnStage):
    """Prepends a constant 1 to the feature vector."""

    defaults: ClassVar[dict] = {"inputCol": "features", "outputCol": "features"}

    def _expression(self, input_col: Column) -> Column:
        return with_intercept(input_col)


class _ImageFeatures(Transformer, _Stage):
    """Converts fixed-shape images, either packed or with pixel arrays, to feature vectors."""

    shape = _param("shape", "height, width and channels of the images")
    defaults: ClassVar[dict] = {
        "inputCol": "image",
        "outputCol": "features",
        "shape": [STANDARD_SHAPE.height, STANDARD_SHAPE.width, STANDARD_SHAPE.channels],
    }

    def featurizer(self) -> GrayPixels | PooledResponses:
        """Build the featurizer from this stage's params."""
        raise NotImplementedError

    def checked(self, dataset: DataFrame) -> DataFrame:
        """Copy images to the featurizer's column, replacing those of the wrong shape with null."""
        featurizer = self.featurizer()
        image = col(self.getInputCol())
        packed = "planes" in dataset.schema[self.getInputCol()].dataType.names
        is_valid = (images.declares_shape if packed else images.has_shape)(
            image, featurizer.shape
        )
        return dataset.withColumn(featurizer.column, when(is_valid, image))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        featurizer = self.featurizer()
        return self.checked(dataset).withColumn(
            featurizer.column, feature_vectors(featurizer)
        )


class GrayVectors(_ImageFeatures):
    """Fuses `ToGray` and `Flatten` into one faster stage for fixed-shape images."""

    def featurizer(self) -> GrayPixels:
        return GrayPixels(ImageShape(*self.getOrDefault("shape")), self.getOutputCol())


class PooledConvolution(_ImageFeatures, _HasFilters, _HasThreshold, _HasWindows):
    """Fuses `Convolve`, `Rectify`, `Pool` and `Flatten` into one much faster fixed-shape stage."""

    def featurizer(self) -> PooledResponses:
        shape = ImageShape(*self.getOrDefault("shape"))
        threshold = self.getOrDefault("threshold")
        return PooledResponses(
            self._bank(), threshold, self._windows(), shape, self.getOutputCol()
        )


class Standardize(Estimator, _Stage):
    """Estimates each feature's mean and sample standard deviation."""

    width = _param("width", "length of a usable vector")
    defaults: ClassVar[dict] = {"inputCol": "features", "outputCol": "features"}

    def _fit(self, dataset: DataFrame) -> "StandardizeModel":
        column = self.getInputCol()
        width = self.getOrDefault("width")
        scaler = Scaler.fit(
            dataset.filter(is_valid_vector(col(column), width)), width, column
        )
        col_params = {"inputCol": column, "outputCol": self.getOutputCol()}
        return StandardizeModel(mean=scaler.mean, scale=scaler.scale, **col_params)


class StandardizeModel(_ColumnStage, Model, _HasScaler):
    """Centers and scales features using the fitted statistics; constant features become 0."""

    def _expression(self, input_col: Column) -> Column:
        scaler = self._scaler()
        return when(
            is_valid_vector(input_col, len(scaler.mean)), scaler.apply(input_col)
        )


class LinearClassifier(Estimator, _Stage, HasLabelCol, HasPredictionCol):
    """Fits least squares, or ridge regression if there is a penalty, to +1/-1 class targets."""

    width = _param("width", "length of a usable vector")
    penalty = _param("penalty", "weight of the squared norm of the model; 0 or more")
    standardize = _param(
        "standardize", "whether to standardize features and add an intercept"
    )
    nClasses = _param("nClasses", "number of classes")
    defaults: ClassVar[dict] = {
        "inputCol": "features",
        "outputCol": "scores",
        "penalty": 0.0,
        "standardize": False,
        "nClasses": N_CLASSES,
    }

    def _fit(self, dataset: DataFrame) -> "LinearClassifierModel":
        vectors = StoredVectors(self.getOrDefault("width"), self.getInputCol())
        label = self.getLabelCol()
        n_classes = self.getOrDefault("nClasses")
        is_valid = is_valid_class(col(label), n_classes) & is_valid_vector(
            col(vectors.column), vectors.width
        )
        moments = compute_moments(
            dataset.filter(is_valid), vectors, class_targets(label, n_classes)
        )
        penalty = self.getOrDefault("penalty")
        standardize = self.getOrDefault("standardize")
        return LinearClassifierModel.of(
            solve_ridge(moments, penalty, standardize, n_classes),
            inputCol=vectors.column,
            outputCol=self.getOutputCol(),
            predictionCol=self.getPredictionCol(),
        )


class LinearClassifierModel(Model, _HasScaler, HasPredictionCol):
    """Adds the class scores and the predicted class."""

    weights = _array_param(
        "weights", "one row per feature, after the intercept if there is one"
    )
    defaults: ClassVar[dict] = {"inputCol": "features", "outputCol": "scores"}

    @classmethod
    def of(cls, model: LinearModel, **col_params: str) -> "LinearClassifierModel":
        """Create a stage from a fitted `LinearModel`."""
        scaler_params = {} if model.scaler is None else vars(model.scaler)
        return cls(weights=model.weights, **scaler_params, **col_params)

    def _model_and_width(self) -> tuple[LinearModel, int]:
        model = LinearModel(self._array("weights"), self._scaler())
        return model, len(model.weights if model.scaler is None else model.scaler.mean)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model, width = self._model_and_width()
        input_col = col(self.getInputCol())
        output_col = self.getOutputCol()
        return (
            dataset.withColumn(
                output_col, when(is_valid_vector(input_col, width), input_col)
            )
            .withColumn(
                output_col, class_scores(StoredVectors(width, output_col), model)
            )
            .withColumn(self.getPredictionCol(), best_class(col(output_col)))
        )

    def transform_images(
        self, dataset: DataFrame, feature_stage: _ImageFeatures
    ) -> DataFrame:
        """Apply `feature_stage` and then this stage, without materializing the feature vectors."""
        featurizer, (model, width) = feature_stage.featurizer(), self._model_and_width()
        if (featurizer.column, featurizer.width) != (self.getInputCol(), width):
            return self.transform(feature_stage.transform(dataset))
        output_col = self.getOutputCol()
        stage_copy = feature_stage.copy({feature_stage.outputCol: output_col})
        return (
            stage_copy.checked(dataset)
            .withColumn(output_col, finite_class_scores(stage_copy.featurizer(), model))
            .withColumn(self.getPredictionCol(), best_class(col(output_col)))
        )


def classify_images(pipeline: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Add scores and predictions like `pipeline.transform`, for callers that don't need features.

    An image feature stage followed by a linear classifier is fused into one step. Each task then
    needs one Python worker instead of two, and the wide feature vectors stay in that worker.
    """
    match pipeline.stages:
        case [_ImageFeatures() as features, LinearClassifierModel() as classifier]:
            return classifier.transform_images(dataset, features)
    return pipeline.transform(dataset)


class KMeans(Estimator, _Stage, HasPredictionCol):
    """Fits k cluster centers to the valid vectors. The result is independent of partitioning."""

    width = _param("width", "length of a usable vector")
    k = _param("k", "number of clusters")
    seed = _param("seed", "picks the starting centers")
    maxIter = _param("maxIter", "the most iterations")
    tol = _param("tol", "the fit ends once no center moves farther than this")
    defaults: ClassVar[dict] = {
        "inputCol": "features",
        "outputCol": "distance",
        "k": DEFAULT_CLUSTERS,
        "seed": 0,
        "maxIter": DEFAULT_ITERATIONS,
        "tol": DEFAULT_TOLERANCE,
    }

    def _fit(self, dataset: DataFrame) -> "KMeansModel":
        vectors = StoredVectors(self.getOrDefault("width"), self.getInputCol())
        input_col = col(vectors.column)
        valid_df = dataset.select(input_col).filter(
            is_valid_vector(input_col, vectors.width)
        )
        params = map(self.getOrDefault, ("k", "seed", "maxIter", "tol"))
        with cache_scope() as caches:
            centers = fit_kmeans(caches.keep(valid_df), vectors, *params)
        if not len(centers):
            raise ValueError("there is no usable vector to cluster")
        return KMeansModel(
            centers=centers,
            inputCol=vectors.column,
            outputCol=self.getOutputCol(),
            predictionCol=self.getPredictionCol(),
        )


class KMeansModel(Model, _Stage, HasPredictionCol):
    """Adds the index of the nearest center and the Euclidean distance to it."""

    centers = _array_param("centers", "one row per cluster")
    defaults: ClassVar[dict] = {"inputCol": "features", "outputCol": "distance"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = col(self.getInputCol())
        output_col = self.getOutputCol()
        centers = self._array("centers")
        width = centers.shape[1]
        nearest = col(output_col)
        cols = {
            self.getPredictionCol(): nearest["cluster_no"],
            output_col: sqrt(nearest["cost"]),
        }
        return (
            dataset.withColumn(
                output_col, when(is_valid_vector(input_col, width), input_col)
            )
            .withColumn(
                output_col, nearest_center(StoredVectors(width, output_col), centers)
            )
            .withColumns(cols)
        )

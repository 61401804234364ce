"""PCA whitening of embeddings: centre them, project onto their principal components and scale to unit variance.

Each task computes partial sums and cross products, which Spark aggregates. The driver never collects more than
one dimension-by-dimension matrix, regardless of the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.feast import leading_eigenpairs
from ledgerwatch.llm.tasks import Columns, to_list_array, map_batches
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.storage import materialize, scratch_scope


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors whose element-wise sum is ``sums``.

    Attributes:
        variances: The leading eigenvalues of the population covariance (divisor ``count``), in descending order.
        components: The unit eigenvectors, as rows.
        total_variance: The trace of the covariance.
        identity_error: The maximum absolute deviation of the whitened training vectors' covariance from the identity.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.sums / self.count)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose ``vector`` is non-empty and contains only finite values. Spark orders NaN above infinity."""
    is_finite = (
        "array_min(vector) > double('-inf') AND array_max(vector) < double('inf')"
    )
    return df.filter(f"{is_finite} AND NOT array_contains(vector, double('nan'))")


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
    )


def _sum_vectors(vectors: DataFrame) -> np.ndarray:
    sums = aggregate_by_key(
        vectors.selectExpr("posexplode(vector) AS (place, entry)"),
        ["place"],
        total="sum(double(entry))",
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _compute_covariance(
    vectors: DataFrame, mean: np.ndarray, projection: np.ndarray | None = None
) -> np.ndarray:
    """Compute the covariance of the vectors or their projections, centring first to avoid loss of precision."""
    dimension = len(mean) if projection is None else projection.shape[1]

    def sum_cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            centred = _to_matrix(batch) - mean
            # Append a column of ones to get the row count and the residual mean left by rounding error.
            augmented = np.column_stack(
                (
                    centred if projection is None else centred @ projection,
                    np.ones(len(centred)),
                )
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield flat_indices, gram.flat[flat_indices]

    partial_sums = map_batches(vectors, sum_cross_products, "cell long, total double")
    cells = aggregate_by_key(partial_sums, ["cell"], total="sum(total)").toArrow()
    upper = np.bincount(
        cells["cell"].to_numpy(), cells["total"].to_numpy(), (dimension + 1) ** 2
    ).reshape(dimension + 1, -1)
    moments = (upper + np.triu(upper, 1).T) / upper[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def fit_whitening(
    df: DataFrame, num_components: int, vector_column: str = "embedding"
) -> WhiteningModel:
    """Fit up to ``num_components`` components on all distinct vectors, so that duplicates carry no extra weight.

    Vectors that are null, empty, or contain a null or non-finite value are excluded. The dimension is the most common
    remaining length, with ties going to the largest, and vectors of other lengths are also excluded. Zero-variance
    directions yield no component, so fewer than two distinct vectors yield none. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. ``sums`` is exact for integer values as long as it stays below 2 ** 53.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        distinct_vectors = materialize(
            _filter_valid_vectors(
                df.select(F.col(vector_column).alias("vector"))
            ).distinct(),
            "vectors",
        )
        length_counts = aggregate_by_key(
            distinct_vectors, [F.size("vector").alias("length")], count="count(*)"
        )
        count, dimension = length_counts.agg(
            F.max(F.struct("count", "length"))
        ).first()[0] or (0, 0)
        if not count:
            return WhiteningModel(
                0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0
            )
        vectors = distinct_vectors.filter(F.size("vector") == dimension)
        sums = _sum_vectors(vectors)
        covariance = _compute_covariance(vectors, sums / count)
        variances, components = leading_eigenpairs(spark, covariance, num_components)
        error = abs(
            _compute_covariance(
                vectors, sums / count, components.T / np.sqrt(variances)
            )
            - np.eye(len(components))
        ).max(initial=0)
    return WhiteningModel(
        count, sums, variances, components, float(np.trace(covariance)), float(error)
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's ``vec_id``, ``vector`` and ``whitened`` vector, without a shuffle.

    Rows whose vector would be excluded from fitting are dropped. All others are kept, even with a null or duplicate id.
    Other columns are ignored.
    """
    vectors = _filter_valid_vectors(
        df.select(
            F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")
        )
    )

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offsets = np.arange(batch.num_rows + 1) * len(model.variances)
            yield *batch.columns, to_list_array(
                model.apply(_to_matrix(batch)).ravel(), offsets
            )

    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in vectors.dtypes),
            "whitened array<double>",
        ]
    )
    return map_batches(
        vectors.filter(F.size("vector") == len(model.sums)), whiten_partition, schema
    )

"""PCA whitening for embeddings: project onto principal components and scale to unit variance.

Fitting materializes the centred rows in blocks and bidiagonalizes them, with one pass per
iteration. Neither the covariance matrix nor any per-row data is collected to the driver, so memory
scales with the vector dimension times the number of iterations. The blocks are deleted afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.llm.bidiagonal import leading_singular_pairs
from stayweave.llm.exchange import limit_arrow_batch_size, to_list_array, store
from stayweave.llm.vectors import is_finite_vector
from stayweave.sources import folders
from stayweave.workspace import delete_materialized

_BLOCK_VALUES = 1 << 16
# Maximum partial sums collected per pass. Above this, they are pre-aggregated on the executors.
_MOST_PARTIAL_SUMS = 256

_BlockFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to `count` distinct vectors with per-dimension `sums`.

    The rows of `components` are unit eigenvectors of the population covariance (divided by
    `count`), in descending eigenvalue order. `deviations` holds the square roots of the
    eigenvalues and `explained` the explained variance ratios. `identity_error` is the maximum
    absolute difference between the identity matrix and the covariance of all whitened vectors.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def whiten(self, embedding_col: str) -> Column:
        """Return an array with one coordinate per component; null for vectors a fit would skip."""
        count = self.count
        sums = self.sums
        projection = self.components.T / self.deviations

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
            rows = vectors.flatten().to_numpy().reshape(not_null.sum(), len(sums))
            return to_list_array(
                (_center_rows(rows, count, sums) @ projection).ravel(),
                not_null * projection.shape[1],
            )

        vector = F.col(embedding_col).cast("array<double>")
        is_valid = (
            is_finite_vector(vector) & (F.size(vector) == len(sums)) & F.lit(count > 0)
        )
        return F.when(is_valid, project(F.when(is_valid, vector)))

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON so that later runs can apply exactly the same transform."""
        folders.write_text(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by `WhiteningModel.write`, with no loss of precision."""
    params = json.loads(folders.read_text(spark, path))
    arrays = {
        name: np.array(value, float)
        for name, value in params.items()
        if isinstance(value, list)
    }
    shape = len(params["deviations"]), len(params["sums"])
    return WhiteningModel(
        **params | arrays | {"components": arrays["components"].reshape(shape)}
    )


def fit_whitening(vectors: DataFrame, components: int = 16) -> WhiteningModel:
    """Fit up to `components` leading principal components to the distinct `embedding` values.

    Vectors that are null, empty, or contain a null or non-finite element are skipped. If
    dimensions differ, only the most common one is fitted, with ties going to the largest.
    Duplicates count once, and other columns are ignored.

    Zero-variance directions cannot be scaled and are dropped, so fewer than two distinct vectors
    yield no components. For repeated eigenvalues, any orthonormal basis of the eigenspace may be
    returned. Signs are normalized so that each component's largest-magnitude entry is positive.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    limit_arrow_batch_size(vectors.sparkSession)
    embeddings = vectors.select(
        F.col("embedding").cast("array<double>").alias("embedding")
    )
    distinct_df = store(
        embeddings.where(
            is_finite_vector("embedding") & (F.size("embedding") > 0)
        ).distinct()
    )
    width_counts = distinct_df.groupBy(F.size("embedding").alias("width")).count()
    count, width = width_counts.agg(F.max(F.struct("count", "width"))).first()[0] or (
        0,
        0,
    )
    if not count:
        delete_materialized(distinct_df)
        return WhiteningModel(
            0, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0), 0.0
        )

    training_df = distinct_df.where(F.size("embedding") == width)
    dimension_sums = (
        training_df.select(F.posexplode("embedding")).groupBy("pos").sum("col")
    )
    sums = np.array([total for _, total in sorted(dimension_sums.collect())])
    blocks = store(
        training_df.mapInArrow(partial(_center_in_blocks, count, sums), "values binary")
    )
    delete_materialized(distinct_df)
    # Caching only saves I/O. Lost partitions are reloaded from the materialized table.
    blocks.persist()
    try:
        num_partitions = blocks.select(F.spark_partition_id()).distinct().count()
        sum_blocks = partial(_sum_over_blocks, blocks, num_partitions, width)

        def compute_products(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            products = sum_blocks(partial(_partial_products, coefficients))
            return products[0], products[1:]

        (sum_of_squares,) = sum_blocks(lambda rows: np.square(rows).sum())
        singular_values, axes = leading_singular_pairs(
            compute_products, width, sum_of_squares, components
        )
        axes *= np.sign(
            np.take_along_axis(axes, abs(axes).argmax(axis=1, keepdims=True), 1)
        )
        deviations = singular_values / np.sqrt(count)
        error = _identity_error(sum_blocks, count, axes.T / deviations)
    finally:
        blocks.unpersist()
        delete_materialized(blocks)
    return WhiteningModel(
        count, sums, axes, deviations, singular_values**2 / sum_of_squares, error
    )


def _center_rows(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean, dividing last so that integer inputs stay exact even with a large mean."""
    return (count * rows - sums) / count


def _center_in_blocks(
    count: int, sums: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _center_rows(
            batch["embedding"].flatten().to_numpy().reshape(-1, len(sums)), count, sums
        )
        blocks = np.array_split(rows, rows.size // _BLOCK_VALUES + 1)
        yield pa.record_batch({"values": [block.tobytes() for block in blocks]})


def _partial_products(coefficients: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a block's contributions to `u . u` and `X^T u`, concatenated; u is the left vector."""
    left_vector = rows @ coefficients
    return np.append(left_vector @ left_vector, rows.T @ left_vector)


def _sum_over_blocks(
    blocks: DataFrame, tasks: int, width: int, term: _BlockFn
) -> np.ndarray:
    """Apply `term` to the rows of each block and return the flattened sum of the results."""

    def sum_partition(
        block_fn: _BlockFn, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        results = (
            block_fn(np.frombuffer(buffer))
            for batch in batches
            for buffer in batch[0].to_pylist()
        )
        if (first := next(results, None)) is not None:
            yield pa.record_batch({"values": [sum(results, first).tobytes()]})

    sum_terms = partial(sum_partition, lambda values: term(values.reshape(-1, width)))
    partial_sums = blocks.mapInArrow(sum_terms, blocks.schema)
    if tasks > _MOST_PARTIAL_SUMS:
        repartitioned = partial_sums.repartition(_MOST_PARTIAL_SUMS)
        partial_sums = repartitioned.mapInArrow(
            partial(sum_partition, np.ravel), blocks.schema
        )
    return sum(np.frombuffer(row.values) for row in partial_sums.collect())


def _identity_error(
    total: Callable[[_BlockFn], np.ndarray], count: int, projection: np.ndarray
) -> float:
    def compute_moments(rows: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(rows)), rows @ projection])
        return augmented.T @ augmented

    num_components = projection.shape[1]
    moments = (
        total(compute_moments).reshape(num_components + 1, num_components + 1) / count
    )
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(abs(covariance - np.eye(num_components)).max(initial=0))

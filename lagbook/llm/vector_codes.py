"""Product quantisation: split a vector into subvectors and encode each as a centroid index.

Components are scaled to integers first. All sums are then exact, so codebooks are deterministic
under repartitioning and task retries. Training packs the vectors into blocks once. Each iteration
assigns and aggregates every block in one step, and shuffles only the per-centroid sums.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.llm.ball_kmeans import reassign
from lagbook.llm.spans import lengths_to_offsets
from lagbook.llm.texts import slice_by_size, with_struct_fields
from lagbook.sources.workspace import materialize

MAX_ENTRIES = 256

_ENCODING_SCHEMA = "struct<code: array<smallint>, error: bigint>"
# Packed points, their cluster assignment in each subspace, and per-centroid sums and counts.
_BLOCK_SCHEMA = "points binary, balls binary, totals array<bigint>"
_COMPONENT = np.dtype("<i4")
_BALL = np.dtype("<i2")
# 1 MiB per block, also small enough that sums of 30-bit components are exact in floating point.
_BLOCK_COMPONENTS = 1 << 18
# Limits the number of iterations to recompute after losing an executor.
_PASSES_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors multiplied by ``scale``.

    ``entries`` has shape (subspaces, centroids, subvector dimension).
    """

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, vector: Column | str) -> Column:
        """Return the ``code`` and ``error`` of vectors with ``dimension`` finite components."""

        def encode_batch(vectors: pa.Array) -> pa.Array:
            assignments, errors = self._assign(self._points(vectors))
            offsets = np.arange(len(vectors) + 1) * len(self.entries)
            code = pa.ListArray.from_arrays(offsets, assignments.ravel())
            return pa.StructArray.from_arrays([code, errors], ["code", "error"])

        return F.arrow_udf(encode_batch, _ENCODING_SCHEMA)(vector)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct an approximate vector from its code, in the original units."""
        subspaces = np.arange(len(self.entries))

        def decode_batch(codes: pa.Array) -> pa.Array:
            centroids = self.entries[
                subspaces, codes.flatten().to_numpy().reshape(-1, len(subspaces))
            ]
            sizes = pc.is_valid(codes).to_numpy(zero_copy_only=False) * self.dimension
            values = centroids.ravel() / self.scale
            return pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), values, mask=codes.is_null()
            )

        return F.arrow_udf(decode_batch, "array<double>")(code)

    def first_pass(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the ``embedding`` column into blocks with initial cluster assignments."""
        for batch in batches:
            for block_slice in slice_by_size(
                np.full(len(batch), self.dimension), _BLOCK_COMPONENTS
            ):
                yield self._block(self._points(batch["embedding"][block_slice]))

    def next_pass(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reassign each block's points, starting from the previous iteration's assignments."""
        n_subspaces, _, subvector_dim = self.entries.shape
        for batch in batches:
            for block in batch.to_pylist():
                points = np.frombuffer(block["points"], _COMPONENT).reshape(
                    n_subspaces, -1, subvector_dim
                )
                assignments = np.frombuffer(block["balls"], _BALL).reshape(
                    -1, n_subspaces
                )
                yield self._block(points.astype(np.int64), assignments)

    def _points(self, vectors: pa.Array) -> np.ndarray:
        """Return scaled components with shape (subspaces, vectors, subvector dimension)."""
        n_subspaces, _, subvector_dim = self.entries.shape
        components = vectors.flatten().cast(pa.float64()).to_numpy()
        points = np.floor(components * self.scale).reshape(
            len(vectors), n_subspaces, subvector_dim
        )
        if (
            np.square(points).sum(axis=(1, 2)).max(initial=0) * (16 + 2 * n_subspaces)
            >= 2**63
        ):
            raise OverflowError(
                "a vector is too long for 64-bit distances; choose a lower scale"
            )
        return points.swapaxes(0, 1).astype(np.int64, order="C")

    def _assign(
        self, points: np.ndarray, assignments: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid per subspace and its total squared error.

        Passing previous ``assignments`` speeds up the search.
        """
        if assignments is None:
            assignments = np.zeros((points.shape[1], len(points)), _BALL)
        results = list(
            map(
                reassign, points, self.entries, assignments.T.astype(np.intp, order="C")
            )
        )
        nearest = np.column_stack([result.nearest for result in results]).astype(_BALL)
        return nearest, sum(result.errors for result in results)

    def _block(
        self, points: np.ndarray, assignments: np.ndarray | None = None
    ) -> pa.RecordBatch:
        assignments, _ = self._assign(points, assignments)
        totals = [
            np.bincount(nearest, weights, minlength=self.entries.shape[1])
            for nearest, subvectors in zip(assignments.T, points)
            for weights in (*subvectors.T, None)
        ]
        block = {
            "points": [points.astype(_COMPONENT).tobytes()],
            "balls": [assignments.tobytes()],
            "totals": [np.concatenate(totals).astype(np.int64)],
        }
        return pa.record_batch(block)


def train_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    max_iterations: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Split ``embedding`` into ``parts`` equal contiguous subvectors and fit a codebook for each.

    Each component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialised from the
    vectors with the smallest ``vec_id``. Each iteration assigns every subvector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the
    floor of its mean.

    Vectors are excluded if they are null or empty, contain a null or non-finite component, or
    differ from the most common length. Rows are not deduplicated. Null ids sort last, and equal
    ids are ordered by embedding. The number of centroids, ``entries``, is capped at the number of
    vectors, so empty input gives empty codebooks. Other columns are ignored.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(f"codebooks need a part, and from 1 to {MAX_ENTRIES} entries")
    length_counts = (
        vectors.filter(_is_finite())
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return Codebooks(np.empty((parts, 0, 0), np.int64), scale)
    if most_common.length % parts:
        raise ValueError(
            f"vectors of {most_common.length} components have no {parts} equal parts"
        )

    valid_vectors = _filter_valid_vectors(vectors, most_common.length).select(
        "vec_id", "embedding"
    )
    seeds = valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").take(entries)
    centroids = np.floor(
        np.array([seed.embedding for seed in seeds], float) * scale
    ).astype(np.int64)
    codebooks = Codebooks(
        centroids.reshape(len(seeds), parts, -1).swapaxes(0, 1), scale
    )
    return _refine_codebooks(
        codebooks, valid_vectors.select("embedding"), max_iterations
    )


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each vector's ``code`` (one centroid index per subspace) and squared ``error``.

    The error is in scaled units. Rows that training would exclude are dropped. Existing ``code``
    and ``error`` columns are overwritten, and all other columns are preserved.
    """
    return with_struct_fields(
        _filter_valid_vectors(vectors, codebooks.dimension),
        codebooks.encode("embedding"),
    )


def _is_finite() -> Column:
    # NaN sorts above infinity. With a null component, array_contains returns null instead of false.
    is_bounded_above = F.array_max("embedding") < float("inf")
    return is_bounded_above & ~F.array_contains("embedding", float("-inf"))


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.filter(_is_finite() & (F.size("embedding") == dimension))


def _refine_codebooks(
    codebooks: Codebooks, vectors: DataFrame, max_iterations: int
) -> Codebooks:
    """Run k-means, caching assignments with the points to warm-start the next iteration."""
    blocks = vectors.mapInArrow(codebooks.first_pass, _BLOCK_SCHEMA)
    cached = []
    try:
        for iteration in range(1, max_iterations + 1):
            if iteration % _PASSES_PER_CHECKPOINT == 0:
                blocks = materialize(blocks, "balls")
            cached.append(blocks.persist())
            centroids = _update_centroids(blocks, codebooks.entries)
            if len(cached) > 1:
                cached.pop(0).unpersist()
            if np.array_equal(centroids, codebooks.entries):
                break
            codebooks = replace(codebooks, entries=centroids)
            blocks = blocks.drop("totals").mapInArrow(
                codebooks.next_pass, _BLOCK_SCHEMA
            )
    finally:
        for df in cached:
            df.unpersist()
    return codebooks


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute the centroids of non-empty clusters, collecting only their sums and counts."""
    n_subspaces, n_centroids, _ = centroids.shape
    by_position = blocks.select(F.posexplode("totals").alias("place", "total")).groupBy(
        "place"
    )
    rows = sorted(by_position.agg(F.sum(F.col("total").cast("decimal(19)"))).collect())
    totals = np.array([int(total) for _, total in rows], object)
    totals = totals.reshape(n_subspaces, -1, n_centroids).swapaxes(1, 2)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )

"""Exact top-k inner-product search by no-random-access aggregation.

The algorithm is NRA (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).
Each shard of candidates keeps one sorted list per dimension. A query scans each list in descending
order of score contribution, maintaining lower and upper bounds on every candidate's score. It stops
once no candidate outside the top k has an upper bound that reaches the k-th lower bound. Exact
scores are then computed only for the top k, and Spark merges the results from all shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.llm.tasks import ship_package
from farebook.sources.scratch import materialize

SHARD_ROWS = 4_096
BLOCK_QUERIES = 4_096

_QUERIES_PER_BATCH = 256
# Scan depths, as fractions of the list length, at which the stopping condition is checked.
_SCAN_DEPTHS = (
    1 / 64,
    1 / 16,
    1 / 4,
    1 / 2,
    3 / 4,
    7 / 8,
    15 / 16,
    31 / 32,
    63 / 64,
    1,
)
_LONG = np.iinfo(np.int64)
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "share_read": pa.float64(),
    }
)


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda value: F.abs(value) < float("inf"))
    return F.when(
        all_finite, F.transform(doubles, lambda value: F.floor(value * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded, and
    scores are clipped to the int64 range. ``share_read`` is the fraction of the sorted lists
    scanned in the candidate's shard. Other columns are ignored, and the result is empty if either
    input is.

    Each task processes one block of queries and one shard of candidates, both of bounded size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(candidates.sparkSession)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = queries.count() // block_queries + 1
    num_shards = candidates.count() // shard_rows + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(
                bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .groupBy("block", "shard")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        # Fetch k + 1 candidates, since one of them may be the query itself.
        return _search_shard(block, shard, k + 1)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            bucket_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(
            search, "query_id long, vec_id long, score long, share_read double"
        )
        .filter("query_id != vec_id")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score", "share_read")
    )


class SortedLists:
    """Candidate lists sorted by descending value, one per dimension and one for its negation."""

    def __init__(self, vectors: np.ndarray):
        rows = np.argsort(vectors.T, axis=1)
        values = np.take_along_axis(vectors.T, rows, axis=1)
        self._rows = np.concatenate([rows[:, ::-1], rows])
        self._values = np.concatenate([values[:, ::-1], -values])

    def winners(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of each query's top ``k`` candidates and its final scan depth."""
        size = self._rows.shape[1]
        weights = np.maximum(np.concatenate([queries, -queries], axis=1), 0)
        top_rows = np.empty((len(queries), k), np.int64)
        depths = np.empty(len(queries), np.int64)
        # An unread entry is bounded by its list's minimum and the most recently read value.
        min_values = np.repeat(self._values[:, -1:], size, axis=1)
        active, start = np.arange(len(queries)), 0
        for depth in sorted(
            {int(np.ceil(fraction * size)) for fraction in _SCAN_DEPTHS}
        ):
            np.put_along_axis(
                min_values, self._rows[:, start:depth], self._values[:, start:depth], 1
            )
            max_values = np.maximum(min_values, self._values[:, depth - 1 : depth])
            lower, upper = (
                _break_ties(weights[active] @ bound)
                for bound in (min_values, max_values)
            )
            kth_lower = np.partition(lower, size - k, axis=1)[:, size - k, None]
            is_viable = upper >= kth_lower
            converged = is_viable.sum(axis=1) == k
            top_rows[active[converged]] = np.nonzero(is_viable[converged])[1].reshape(
                -1, k
            )
            depths[active[converged]] = depth
            active, start = active[~converged], depth
            if not len(active):
                break
        return top_rows, depths


def _break_ties(scores: np.ndarray) -> np.ndarray:
    """Make scores unique while preserving their order, breaking ties by the lower index."""
    size = scores.shape[1]
    return _clip_to_int64(scores) * size - np.arange(size).astype(scores.dtype)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _TOP_K_SCHEMA.empty_table()
    shard, k = shard.sort_by("vec_id"), min(k, len(shard))
    matrix = _to_matrix(
        pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
    )
    # Doubles are fast and exact up to 2**53; beyond that, use Python integers to stay exact.
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    fits_double = (matrix.shape[1] * max_abs**2 + 1) * len(shard) < 2**53
    queries, vectors = np.split(
        matrix.astype(np.float64 if fits_double else object), [len(block)]
    )

    sorted_lists, results = SortedLists(vectors), []
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        rows, depths = sorted_lists.winners(queries[batch], k)
        scores = _clip_to_int64(
            (vectors[rows] * queries[batch, None]).sum(axis=2)
        ).astype(np.int64)
        columns = [
            query_ids[batch].repeat(k),
            vec_ids[rows],
            scores,
            depths.repeat(k) / len(shard),
        ]
        results.append(
            pa.record_batch([column.ravel() for column in columns], _TOP_K_SCHEMA)
        )
    return pa.Table.from_batches(results)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return materialize(
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter("vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )

"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Each vector is assigned to its highest-scoring partition. A query probes several of its highest-scoring partitions and
searches them exhaustively. The number of probes is calibrated by first running a brute-force search on a sample of the
queries, which shows how many are needed to reach the target recall. The index scales with the table: a partition that
holds multiple blocks of vectors is subpartitioned by its own router.

Vectors are ignored if they are null or zero, have a null or non-finite component, have no id, or differ from the most
common length. Rows that share an id count as one neighbour, with the highest similarity among them.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.routing import Router, RouterTree
from swipewatch.llm.sampling import sample_groups, sample_rows
from swipewatch.workspace import materialize

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"
_QUERIES_PER_BATCH = 128
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Each router learns at most ``partitions`` partitions from ``sample_rows`` vectors, and recall is measured on
    ``trial_queries`` queries. With two router levels, an index has at most ``partitions`` squared partitions, each with
    one row of weights. A task compares about ``block_rows`` vectors with as many queries, regardless of partition skew.
    """

    partitions: int = 128
    sample_rows: int = 12_288
    recall: float = 0.97
    trial_queries: int = 256
    block_rows: int = 8_192


class PartitionedIndex:
    """An index of the ``vec_id`` and ``embedding`` of all rows; other columns are ignored."""

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self._settings = settings
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        self._dimensions = most_common.length if most_common else 1

        valid_vectors = self._comparable(vectors)
        sample = sample_rows(valid_vectors, ["vec_id"], settings.sample_rows).toArrow()[
            "embedding"
        ]
        root_router = Router.fit(
            _normalize_rows(_to_scaled_matrix(sample, self._dimensions)),
            settings.partitions,
        )
        self._file(valid_vectors, RouterTree(root_router, {}))
        if inner_routers := self._fit_inner_routers():
            self._file(
                self.rows.drop("partition"), RouterTree(root_router, inner_routers)
            )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` nearest neighbours found per query.

        The score is the cosine similarity in double precision. Ties go to the smaller id, and self-matches are excluded.
        ``probes`` is the number of partitions to search; by default it is calibrated with ``probes_for_recall``.
        """
        probes = max(
            probes or self.probes_for_recall(queries, k), self._probes_to_fill(k)
        )
        routed_queries = materialize(
            self._routed(
                self._comparable(queries), partial(self._router.rank, most=probes)
            )
        )
        n_row_blocks = self._blocks(self._filed)
        n_query_blocks = self._blocks(self._rows_per_partition(routed_queries))

        group_keys = ("partition", "row_block", "query_block")
        row_groups = _assign_block_pairs(
            self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        ).groupBy(*group_keys)
        query_groups = _assign_block_pairs(
            routed_queries, "query_block", n_query_blocks, "row_block", n_row_blocks
        ).groupBy(*group_keys)
        dimensions = self._dimensions
        matches = query_groups.cogroup(row_groups).applyInArrow(
            lambda left, right: _find_k_nearest(left, right, k, dimensions),
            _MATCHES_SCHEMA,
        )
        return _merge_top_k(matches, k).drop("partition")

    def probes_for_recall(self, queries: DataFrame, k: int) -> int:
        """Return the minimum number of partitions to probe for a sample of the queries to reach the target recall."""
        sample = sample_rows(
            self._comparable(queries), ["vec_id"], self._settings.trial_queries
        ).toArrow()
        broadcast = self.rows.sparkSession.sparkContext.broadcast(sample)
        dimensions = self._dimensions

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_k_nearest(
                    broadcast.value, pa.table(batch), k, dimensions
                ).to_batches()

        ground_truth = _merge_top_k(
            self.rows.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
        ).collect()
        routes = self._router.rank(
            _normalize_rows(_to_scaled_matrix(sample["embedding"], dimensions)),
            self._router.partitions,
        )
        partition_ranks = dict(
            zip(sample["vec_id"].to_pylist(), routes.argsort(axis=1))
        )
        min_probes = np.sort(
            [
                partition_ranks[match.query_id][match.partition] + 1
                for match in ground_truth
            ]
            or [1]
        )
        probes = int(min_probes[math.ceil(self._settings.recall * len(min_probes)) - 1])
        log.info(
            "%d of %d partitions give a recall of %.3f.",
            probes,
            routes.shape[1],
            np.mean(min_probes <= probes),
        )
        return probes

    def _file(self, vectors: DataFrame, router: RouterTree) -> None:
        self._router = router
        self.rows = materialize(
            self._routed(
                vectors, lambda unit_vectors: router.homes(unit_vectors)[:, None]
            )
        )
        self._filed = self._rows_per_partition(self.rows)

    def _fit_inner_routers(self) -> dict[int, Router]:
        """Fit a router on a sample of each partition that has at least two blocks. Fitting runs on the executors."""
        settings = self._settings
        dimensions = self._dimensions
        n_subpartitions = np.minimum(
            self._filed // settings.block_rows, settings.partitions
        )
        rows_to_split = self.rows.filter(
            F.col("partition").isin(np.flatnonzero(n_subpartitions > 1).tolist())
        )
        sizes = F.lit(self._filed)[F.col("partition")]
        samples = sample_groups(
            rows_to_split, ["vec_id"], "partition", sizes, settings.sample_rows
        ).groupBy("partition")

        def fit_router(sample: pa.Table) -> pa.Table:
            partition = sample["partition"][:1]
            router = Router.fit(
                _normalize_rows(_to_scaled_matrix(sample["embedding"], dimensions)),
                n_subpartitions[partition[0].as_py()],
            )
            return pa.table(
                {"partition": partition, "weights": [router.weights.tobytes()]}
            )

        fitted = samples.applyInArrow(
            fit_router, "partition int, weights binary"
        ).collect()
        return {
            partition_id: Router(
                np.frombuffer(weights, np.float32).reshape(-1, dimensions + 1)
            )
            for partition_id, weights in fitted
        }

    def _probes_to_fill(self, k: int) -> int:
        """Return the number of probes needed for even the smallest partitions to hold ``k`` vectors besides the query."""
        return 1 + int(np.searchsorted(np.cumsum(np.sort(self._filed)), k + 1))

    def _comparable(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).filter(
            F.size("embedding") == self._dimensions
        )

    def _routed(
        self, vectors: DataFrame, partition_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Explode each vector into one row per partition returned by ``partition_fn``."""
        dimensions = self._dimensions

        def route(embeddings: pa.Array) -> pa.Array:
            routes = partition_fn(
                _normalize_rows(_to_scaled_matrix(embeddings, dimensions))
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                np.arange(len(routes) + 1) * routes.shape[1], routes.ravel()
            )

        return vectors.withColumn(
            "partition", F.explode(F.arrow_udf(route, "array<int>")("embedding"))
        )

    def _rows_per_partition(self, routed_vectors: DataFrame) -> np.ndarray:
        counts = dict(routed_vectors.groupBy("partition").count().collect())
        return np.array(
            [counts.get(partition, 0) for partition in range(self._router.partitions)]
        )

    def _blocks(self, counts: np.ndarray) -> Column:
        """Return the number of blocks in each row's partition."""
        return F.lit(np.maximum(1, -(-counts // self._settings.block_rows)))[
            F.col("partition")
        ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _assign_block_pairs(
    vectors: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each vector into one block on its own side and replicate it to every block on the other side."""
    # Both sides may come from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
    bucketed = vectors.toDF(*vectors.columns).withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), n_blocks)
    )
    return bucketed.withColumn(
        other_block_col,
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_other_blocks - 1)),
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to prevent overflow without changing cosines."""
    matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_k_nearest(
    queries: pa.Table, vectors: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the ``k`` nearest neighbours of each query among ``vectors``.

    Rounding in a matrix product depends on row position, so the product is only used to select candidates. These are
    rescored row by row so that identical vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_scaled_matrix(queries["embedding"], dimensions)
    vec_matrix = _to_scaled_matrix(vectors["embedding"], dimensions)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    vec_norms = np.linalg.norm(vec_matrix, axis=1)
    # Select more than k candidates to allow for a self-match and any duplicate ids.
    n_candidates = min(len(vec_ids), k + 1 + len(vec_ids) - len(np.unique(vec_ids)))
    matches = [(query_ids[:0], np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(query_matrix) if n_candidates else 0, _QUERIES_PER_BATCH):
        approx_scores = (
            _normalize_rows(query_matrix[start : start + _QUERIES_PER_BATCH])
            @ vec_matrix.T
            / vec_norms
        )
        cutoffs = (
            np.partition(approx_scores, -n_candidates)[:, -n_candidates]
            - _ROUNDING_TOLERANCE
        )
        for i, (cosines, cutoff) in enumerate(zip(approx_scores, cutoffs), start):
            candidates = np.flatnonzero((cosines >= cutoff) & (vec_ids != query_ids[i]))
            scores = (vec_matrix[candidates] * query_matrix[i]).sum(axis=1) / (
                vec_norms[candidates] * query_norms[i]
            )
            ranked = np.lexsort((vec_ids[candidates], -scores))
            top_k = ranked[
                np.sort(np.unique(vec_ids[candidates[ranked]], return_index=True)[1])[
                    :k
                ]
            ]
            matches.append(
                (np.full(len(top_k), query_ids[i]), candidates[top_k], scores[top_k])
            )
    match_query_ids, indices, scores = map(np.concatenate, zip(*matches))
    partitions = vectors["partition"].take(indices)
    return pa.table(
        {
            "query_id": match_query_ids,
            "vec_id": vec_ids[indices],
            "score": scores,
            "partition": partitions,
        }
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge the per-block results into the top ``k`` matches for each query."""
    best_match_aggs = F.max("score").alias("score"), F.max_by(
        "partition", "score"
    ).alias("partition")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = (
        matches.groupBy("query_id", "vec_id")
        .agg(*best_match_aggs)
        .withColumn("rank", rank)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "partition"
    )

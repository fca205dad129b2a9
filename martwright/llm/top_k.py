"""Exact top-k search by inner product, with distributed histogram selection.

Each pass scores all candidates within their partitions and shuffles only histograms. The merged histograms
identify the bin containing each query's k-th highest score, and the next pass subdivides only that bin. Once the
k-th scores are known, a final pass uses them as filter thresholds. The full score matrix is never stored or shuffled.

Queries are broadcast in blocks of bounded size. Vectors hold integers, so every pass computes the same scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import Batches, materialize, map_batches, workspace

BIN_BITS = 8
BLOCK_QUERIES = 16_384
BLOCK_COMPONENTS = 1 << 22
TILE_SCORES = 1 << 20

# With squared norms below this limit, all scores and score differences fit in a 64-bit integer.
MAX_SQUARED_LENGTH = 2.0**61

_BINS = 1 << BIN_BITS
_SELF_MATCH_SCORE = -(1 << 62)


def quantize(embedding_col: str, scale: int) -> Column:
    """Quantize a float array to the integers ``floor(scale * x)``, or null if any element is null or non-finite."""
    all_finite = forall(
        embedding_col, lambda x: coalesce(F.abs(x) < math.inf, lit(False))
    )
    return when(
        all_finite, transform(embedding_col, lambda x: floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Candidates with the
    query's id are excluded, and ties go to the smaller id. Shorter vectors are zero-padded. A row is dropped
    if its id, its vector or any component is null, or if its squared norm is at least ``MAX_SQUARED_LENGTH``.
    Duplicate rows are treated as separate queries or candidates. If either input is empty, the result is
    empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with workspace(queries.sparkSession, "top-k") as store:
        query_table = store(
            _filter_valid_vectors(queries).withColumn(
                "query_no", monotonically_increasing_id()
            )
        )
        valid_candidates = store(_filter_valid_vectors(candidates)).rows
        max_candidate_norm = math.sqrt(
            valid_candidates.agg(F.max("squared_length")).first()[0] or 0
        )
        dim = query_table.rows.agg(F.max(size("vector"))).first()[0] or 1
        num_blocks = max(
            1,
            math.ceil(
                query_table.count / max(1, min(block_queries, BLOCK_COMPONENTS // dim))
            ),
        )

        results = []
        for block_id in range(num_blocks):
            query_block = query_table.rows.filter(
                f"pmod(xxhash64(query_no), {num_blocks}) = {block_id}"
            ).toArrow()
            search = _Search.start(query_block, dim, max_candidate_norm, k)
            while search.range_bits.any():
                search = _narrow_search(search, valid_candidates)
            results.append(_select_top_k(search, valid_candidates, k))
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _Search:
    """Search state of a query block. Each k-th score is the ``wanted``-th highest in ``low + [0, 2 ** range_bits)``."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    range_bits: np.ndarray
    wanted: np.ndarray

    @classmethod
    def start(
        cls, queries: pa.Table, dim: int, max_candidate_norm: float, k: int
    ) -> "_Search":
        # By Cauchy-Schwarz, the product of the two norms bounds the inner product and all its partial sums.
        bounds = (
            np.sqrt(queries["squared_length"].to_numpy()) * max_candidate_norm * 1.001
        ).astype(np.int64) + 1
        exact_dtype = np.float64 if bounds.max(initial=0) < 1 << 53 else np.int64
        vectors = _to_matrix(queries["vector"].combine_chunks(), dim).astype(
            exact_dtype
        )
        range_bits = np.array(
            [(2 * bound).bit_length() for bound in bounds.tolist()], np.int64
        )
        return cls(
            queries["vec_id"].to_numpy(),
            vectors,
            -bounds,
            range_bits,
            np.full(len(bounds), k),
        )

    @property
    def bin_bits(self) -> np.ndarray:
        return np.maximum(self.range_bits - BIN_BITS, 0)

    def tiles(self, batches: Batches) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the score matrix in bounded-size tiles of (query slice, ascending candidate ids, scores)."""
        for batch in batches:
            batch = batch.sort_by("vec_id")
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["vector"], self.vectors.shape[1]).astype(
                self.vectors.dtype
            )
            queries_per_tile = max(1, TILE_SCORES // max(1, len(ids)))
            for offset in range(0, len(self.ids), queries_per_tile):
                query_slice = slice(offset, offset + queries_per_tile)
                scores = (self.vectors[query_slice] @ vectors.T).astype(np.int64)
                scores[self.ids[query_slice, None] == ids] = _SELF_MATCH_SCORE
                yield query_slice, ids, scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    with_squared_norms = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(vector AS array<long>) AS vector",
        "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS squared_length",
    )
    return with_squared_norms.filter(
        col("vec_id").isNotNull() & (col("squared_length") < MAX_SQUARED_LENGTH)
    )


def _narrow_search(search: _Search, candidates: DataFrame) -> _Search:
    """Run one histogram pass and narrow each query's score range to the bin containing its k-th score."""
    shared = candidates.sparkSession.sparkContext.broadcast(search)
    counts = map_batches(
        candidates,
        partial(_compute_histograms, shared),
        "query long, wanted long, bin long, scores long",
    )
    histograms = counts.groupBy("query", "wanted", "bin").agg(
        *aliased_columns(scores="sum(scores)")
    )
    ranked = histograms.selectExpr(
        "*", "sum(scores) OVER (PARTITION BY query ORDER BY bin DESC) - scores AS above"
    )
    target_bins = (
        ranked.filter("above < wanted")
        .groupBy("query")
        .agg(*aliased_columns(bin="min(bin)", above="max(above)"))
        .toArrow()
    )
    shared.destroy()

    query_idx = target_bins["query"].to_numpy()
    low = search.low.copy()
    target_ranks = search.wanted.copy()
    low[query_idx] += target_bins["bin"].to_numpy() << search.bin_bits[query_idx]
    target_ranks[query_idx] -= target_bins["above"].to_numpy()
    return replace(search, low=low, range_bits=search.bin_bits, wanted=target_ranks)


def _compute_histograms(shared: Broadcast, batches: Batches) -> Batches:
    """Compute a partition's histograms, pruning bins below the local target score as the global one cannot be lower."""
    search: _Search = shared.value
    bin_bits = search.bin_bits
    # Add underflow and overflow bins for out-of-range scores.
    counts = np.zeros((len(search.ids), _BINS + 2), np.int64)
    for query_slice, _, scores in search.tiles(batches):
        scores -= search.low[query_slice, None]
        scores >>= bin_bits[query_slice, None]
        np.clip(scores, -1, _BINS, out=scores)
        scores += (np.arange(len(scores)) * (_BINS + 2) + 1)[:, None]
        counts[query_slice] += np.bincount(
            scores.ravel(), minlength=counts[query_slice].size
        ).reshape(-1, _BINS + 2)

    counts = counts[:, 1:-1] * (
        np.arange(_BINS) < (1 << search.range_bits - bin_bits)[:, None]
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bins = np.nonzero((counts > 0) & (counts_above < search.wanted[:, None]))
    yield pa.record_batch(
        {
            "query": query_idx,
            "wanted": search.wanted[query_idx],
            "bin": bins,
            "scores": counts[query_idx, bins],
        }
    )


def _select_top_k(search: _Search, candidates: DataFrame, k: int) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast(search)
    top_scores = map_batches(
        candidates,
        partial(_filter_top_scores, shared),
        "query long, query_id long, vec_id long, score long",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS rank"
    )
    top_k = materialize(
        top_scores.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
            f"rank <= {k}"
        ),
        "top-k",
    )
    shared.destroy()
    return top_k.rows


def _filter_top_scores(shared: Broadcast, batches: Batches) -> Batches:
    """Yield candidates above the k-th score, plus each tile's lowest-id ties that could still be in the top k."""
    search: _Search = shared.value
    for query_slice, ids, scores in search.tiles(batches):
        rows, cols = np.nonzero(scores >= search.low[query_slice, None])
        top_scores = scores[rows, cols]
        rows = rows + query_slice.start
        tie_idx = np.flatnonzero(top_scores == search.low[rows])
        tie_ranks = np.arange(len(tie_idx)) - np.searchsorted(
            rows[tie_idx], rows[tie_idx]
        )
        keep_mask = np.ones(len(rows), bool)
        keep_mask[tie_idx] = tie_ranks < search.wanted[rows[tie_idx]]
        batch = pa.record_batch(
            {
                "query": rows,
                "query_id": search.ids[rows],
                "vec_id": ids[cols],
                "score": top_scores,
            }
        )
        yield batch.filter(keep_mask)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` columns. Components past the longest query do not affect the score."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix

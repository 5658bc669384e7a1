"""Maximum inner product search within one task, based on LEMP (Teflioudi et al., SIGMOD 2015).

Candidates are scanned in buckets of decreasing norm. To beat a query's current k-th best score, a
candidate needs a cosine similarity of at least ``score / (query norm * max norm in the bucket)``.
If that threshold exceeds 1, the bucket and all later ones are skipped. If it is close to 1,
candidates are pruned on the query's largest coordinates. Otherwise they are pruned by norm only.
"""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Inner products saturate at plus or minus this value.
OVERFLOW = np.iinfo(np.int64).max

_BUCKET_SIZE = 512
_QUERIES_PER_STEP = 2048

# Minimum local cosine threshold at which coordinate pruning pays off, and how many axes to test.
_COORDINATE_COSINE = 0.95
_FOCUS_COORDINATES = 4

# Bounds are computed in floating point and widened by this tolerance. Scores are exact.
SLACK = 1e-6

# Components are clipped to this magnitude to keep squares finite. A norm this large prunes nothing.
HUGE = 1e100


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64).clip(-HUGE, HUGE), axis=1)


def _to_python_ints(vectors: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(vectors)


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, saturating at ``OVERFLOW``.

    Falls back to Python integers where the norms show that float64 could lose precision.
    """
    query_norms = l2_norms(queries)
    candidate_norms = l2_norms(candidates)
    float_vectors = [vectors.astype(np.float64) for vectors in (queries, candidates)]
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (float_vectors[0] @ float_vectors[1].T).astype(np.int64)
    for query_idx in np.flatnonzero(
        query_norms * candidate_norms.max(initial=0) >= 2**52
    ):
        unsafe = query_norms[query_idx] * candidate_norms >= 2**52
        exact_scores = _to_python_ints(candidates[unsafe]) @ _to_python_ints(
            queries[query_idx]
        )
        scores[query_idx, unsafe] = np.clip(exact_scores, -OVERFLOW, OVERFLOW)
    return scores


def _by_length(queries: np.ndarray, needed: np.ndarray, bucket: np.ndarray):
    """Score the bucket's candidates whose norm is large enough for at least one query."""
    upper_bounds = l2_norms(queries)[:, None] * l2_norms(bucket) * (1 + SLACK)
    num_feasible = np.count_nonzero((upper_bounds >= needed[:, None]).any(axis=0))
    scores = inner_products(queries, bucket[:num_feasible])
    query_idx, member_idx = np.nonzero(scores >= needed[:, None])
    return query_idx, member_idx, scores[query_idx, member_idx]


def _by_coordinates(queries: np.ndarray, cosines: np.ndarray, bucket: np.ndarray):
    """Score the candidates whose angles to the focus axes are close enough to the query's."""

    def compute_axis_angles(vectors: np.ndarray) -> np.ndarray:
        return np.arccos(
            np.clip(vectors / np.maximum(l2_norms(vectors), 1)[:, None], -1, 1)
        )

    query_angles = compute_axis_angles(queries)
    bucket_angles = compute_axis_angles(bucket).T
    max_angles = np.arccos(np.minimum(cosines, 1))[:, None] + SLACK
    feasible = np.ones((len(queries), len(bucket)), dtype=bool)
    for axis in np.argsort(-np.abs(queries), axis=1).T[:_FOCUS_COORDINATES]:
        feasible &= (
            np.abs(
                bucket_angles[axis] - np.take_along_axis(query_angles, axis[:, None], 1)
            )
            <= max_angles
        )
    scores = [
        inner_products(query[None], bucket[mask])[0]
        for query, mask in zip(queries, feasible)
    ]
    return *np.nonzero(feasible), np.concatenate(scores)


class _TopKAccumulator:
    """Tracks each query's top k scores and candidate rows. Ties go to the lower row index."""

    def __init__(self, min_scores: np.ndarray, k: int, no_row: int):
        self.score = np.repeat(min_scores[:, None], k, axis=1)
        self.row = np.full(self.score.shape, no_row)

    def offer(self, query_idx: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        kth_score = self.score[query_idx, -1]
        kth_row = self.row[query_idx, -1]
        is_better = (score > kth_score) | (score == kth_score) & (row < kth_row)
        updated_queries = np.unique(query_idx[is_better])
        k = self.score.shape[1]
        query_idx = np.append(np.repeat(updated_queries, k), query_idx[is_better])
        row = np.append(self.row[updated_queries], row[is_better])
        score = np.append(self.score[updated_queries], score[is_better])
        order = np.lexsort((row, ~score, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.score[updated_queries], self.row[updated_queries] = (
            score[top_k],
            row[top_k],
        )


def top_k_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query id, candidate id and score of each query's top ``k`` matches.

    A match must score at least the query's entry in ``min_scores``. Ties go to the lower candidate
    id, and a candidate with the same id as the query is excluded.
    """
    id_order = np.argsort(candidate_ids)
    candidate_ids, candidates = candidate_ids[id_order], candidates[id_order]
    query_norms = l2_norms(queries)
    candidate_norms = l2_norms(candidates)
    norm_order = np.argsort(-candidate_norms, kind="stable")
    top_k = _TopKAccumulator(min_scores, k, no_row=len(candidates))

    def search_bucket(
        active_queries: np.ndarray, rows: np.ndarray, prune, bounds: np.ndarray
    ) -> None:
        for start in range(0, len(active_queries), _QUERIES_PER_STEP):
            batch = active_queries[start : start + _QUERIES_PER_STEP]
            query_idx, member_idx, score = prune(
                queries[batch], bounds[batch], candidates[rows]
            )
            query_idx = batch[query_idx]
            row = rows[member_idx]
            not_self = query_ids[query_idx] != candidate_ids[row]
            top_k.offer(query_idx[not_self], row[not_self], score[not_self])

    for start in range(0, len(candidates), _BUCKET_SIZE):
        rows = norm_order[start : start + _BUCKET_SIZE]
        thresholds = top_k.score[:, -1].copy()
        upper_bounds = query_norms * candidate_norms[rows[0]] * (1 + SLACK)
        is_active = upper_bounds >= thresholds
        if not is_active.any():
            break
        cosines = thresholds / np.maximum(upper_bounds, 1)
        use_coordinates = cosines >= _COORDINATE_COSINE
        search_bucket(
            np.flatnonzero(is_active & use_coordinates), rows, _by_coordinates, cosines
        )
        search_bucket(
            np.flatnonzero(is_active & ~use_coordinates), rows, _by_length, thresholds
        )

    query_idx, rank = np.nonzero(top_k.row < len(candidates))
    return (
        query_ids[query_idx],
        candidate_ids[top_k.row[query_idx, rank]],
        top_k.score[query_idx, rank],
    )

"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np

_ITERATIONS = 15
# An internal node's priority is its centroid's score plus this many standard deviations of the
# leaf centroids below it.
_OPTIMISM = 2.0


class KMeansTree:
    """Splits ``sample`` until each leaf has at most ``leaf_rows`` rows or only identical vectors.

    Node ids start at 0, the root. ``shares`` is the fraction of the sample in each node.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        fractions = []
        self.children = []
        queue = deque([np.arange(len(sample))])
        while queue:
            members = queue.popleft()
            n_clusters = min(branching, -(-len(members) // leaf_rows))
            clusters = (
                _fit_kmeans(sample[members], n_clusters, rng) if n_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            fractions.append(len(members) / len(sample))
            self.children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [centroid for centroid, _ in clusters]
            queue += [members[mask] for _, mask in clusters]
        self.centres = np.array(centroids)
        self.shares = np.array(fractions)
        self._slack = _OPTIMISM * self._leaf_deviations()

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            leaves[members] = node
            if (children := self.children[node]) and len(members):
                nearest = children.start + _assign_clusters(
                    vectors[members], self.centres[children]
                )
                stack += [(child, members[nearest == child]) for child in children]
        return leaves

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, prioritised by their estimated inner product with ``query``."""
        norm, heap = np.linalg.norm(query), [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if not (children := self.children[node]):
                yield node
                continue
            child_slice = slice(children.start, children.stop)
            priorities = (
                self.centres[child_slice] @ query + norm * self._slack[child_slice]
            )
            for entry in zip((-priorities).tolist(), children, strict=True):
                heapq.heappush(heap, entry)

    def _leaf_deviations(self) -> np.ndarray:
        """Return the per-dimension RMS deviation of each node's leaf centroids from its own."""
        variances = np.zeros(len(self.centres))
        for node in reversed(range(len(self.centres))):
            if children := self.children[node]:
                between_var = np.square(
                    self.centres[children] - self.centres[node]
                ).mean(axis=1)
                total_var = between_var + variances[children]
                variances[node] = np.average(total_var, weights=self.shares[children])
        return np.sqrt(variances)


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return up to ``n_clusters`` (centroid, membership mask) pairs, using k-means++ seeding."""
    seeds = [vectors[rng.integers(len(vectors))]]
    sq_distances = np.square(vectors - seeds[0]).sum(axis=1)
    while len(seeds) < n_clusters and 0 < sq_distances.sum() < np.inf:
        seeds.append(
            vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(vectors - seeds[-1]).sum(axis=1)
        )
    centroids = np.array(seeds)
    labels = _assign_clusters(vectors, centroids)
    for _ in range(_ITERATIONS):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        labels, previous_labels = _assign_clusters(vectors, centroids), labels
        if np.array_equal(labels, previous_labels):
            break
    return [(centroids[label], labels == label) for label in np.unique(labels)]

"""Multi-probe LSH with 2-stable projections (Lv et al., "Multi-Probe LSH", 2007).

Each hash table projects a unit vector onto several Gaussian directions and quantizes each
projection into fixed-width slots; the slot indices identify the bucket. A neighbour outside the
query's bucket most likely lies across the few slot boundaries closest to the query, so those
buckets are probed next.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from basisbook.llm.common.arrays import mix64
from basisbook.llm.common.vectors import Vectors


@dataclass(frozen=True)
class PStableLSH:
    """LSH with `tables` hash tables, `projections` projections per table and slot width `width`."""

    tables: int
    projections: int
    width: float

    def buckets(self, vectors: Vectors, probes: int = 1) -> np.ndarray:
        """Return the base bucket and up to `probes` - 1 more per vector and table, likeliest first."""
        shape = (self.tables, self.projections)
        total_projections = self.tables * self.projections
        # Sample row by row so that a direction's leading components do not depend on the batch width.
        directions = np.random.default_rng(1).standard_normal(
            (vectors.values.shape[1], total_projections)
        )
        shifts = np.random.default_rng(2).random(total_projections)
        projected = (vectors.directions() @ directions / self.width + shifts).reshape(
            -1, *shape
        )
        slots, slot_offsets = np.divmod(projected, 1)

        # The bucket hash is a random linear combination of slots, so probing an adjacent slot is an addition.
        coefficients = (
            mix64(np.arange(total_projections)).astype(np.int64).reshape(shape)
        )
        salts = mix64(
            mix64(vectors.widths)[:, None] + np.arange(self.tables, dtype=np.uint64)
        )
        base_hashes = (slots.astype(np.int64) * coefficients).sum(
            axis=2
        ) + salts.astype(np.int64)
        boundary_order = np.argsort(np.minimum(slot_offsets, 1 - slot_offsets), axis=2)
        deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -coefficients, coefficients), boundary_order, 2
        )
        probe_hashes = (
            base_hashes[..., None]
            + deltas @ build_probe_sequence(self.projections, probes).T
        )
        return mix64(probe_hashes).astype(np.int64)


def build_probe_sequence(projections: int, probes: int) -> np.ndarray:
    """Return up to `probes` perturbation vectors, ordered by estimated success probability.

    The zero vector comes first. Column j is the projection with the j-th closest slot boundary: 1
    crosses that boundary and -1 crosses the opposite one. A perturbation's cost is the sum of the
    expected squared distances to the boundaries it crosses.
    """
    ranks = np.arange(1, projections + 1)
    near_costs = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (projections + 1) + near_costs)[::-1]]
    ).tolist()
    identity = np.eye(projections, dtype=np.int64)
    unit_steps = np.vstack([identity, -identity[::-1]])

    sequence = [np.zeros(projections, np.int64)]
    heap = [(costs[0], (0,))]
    while heap and len(sequence) < probes:
        cost, boundaries = heapq.heappop(heap)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            expanded_cost = cost + costs[next_boundary]
            heapq.heappush(
                heap,
                (
                    expanded_cost - costs[boundaries[-1]],
                    (*boundaries[:-1], next_boundary),
                ),
            )
            heapq.heappush(heap, (expanded_cost, (*boundaries, next_boundary)))
        perturbation = unit_steps[[*boundaries]].sum(axis=0)
        if np.count_nonzero(perturbation) == len(boundaries):
            sequence.append(perturbation)
    return np.array(sequence)

"""Query planning for Hamming distance search over fingerprints (GPH; Qin et al., 2018).

The bits are divided into m partitions. If thresholds t(1) to t(m), each -1 or more, sum to
``distance - m + 1``, then two fingerprints within that distance differ by at most t(i) bits in some
partition i. Any such allocation finds every matching pair, so each fingerprint uses the one with
the fewest estimated candidates: it skips (-1) partitions where its value is frequent and uses a
larger radius where it is rare. Grouping correlated bits into one partition amplifies this skew.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITS = 64

# Shuffling one row costs about as much as verifying this many candidates.
_ROW_COST = 20
_CHUNK_BITS = 12
_CHUNK_VALUES = 2**_CHUNK_BITS


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    octets = np.ascontiguousarray(fingerprints).view(np.uint8)
    return np.unpackbits(octets, bitorder="little").reshape(-1, BITS)


def _value(bits: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    return bits[:, bit_indices] @ (1 << np.arange(len(bit_indices)))


def _count_probes(width: int, distance: int) -> np.ndarray:
    """Count the ``width``-bit keys within each Hamming radius from 0 to ``distance``."""
    return np.cumsum([float(math.comb(width, flips)) for flips in range(distance + 1)])


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming over the partitions.

    ``costs[i, f, t]`` is the cost of threshold t, from 0 to the distance, for fingerprint f in
    partition i; threshold -1 has zero cost. The result is indexed by partition and fingerprint.
    """
    num_partitions, num_fingerprints, budget = costs.shape
    # Threshold t uses t + 1 units of the budget, which is the distance plus one.
    min_cost = np.full((num_fingerprints, budget + 1), np.inf)
    min_cost[:, 0] = 0
    allocations = np.zeros((num_partitions, num_fingerprints, budget + 1), np.int8)
    for partition in range(num_partitions):
        prev_cost = min_cost.copy()
        for units in range(1, budget + 1):
            cost = prev_cost[:, :-units] + costs[partition, :, units - 1, None]
            allocations[partition, :, units:][cost < min_cost[:, units:]] = units
            min_cost[:, units:] = np.minimum(min_cost[:, units:], cost)
    remaining = np.full(num_fingerprints, budget)
    thresholds = np.zeros((num_partitions, num_fingerprints), int)
    for partition in reversed(range(num_partitions)):
        units = allocations[partition, np.arange(num_fingerprints), remaining]
        thresholds[partition], remaining = units - 1, remaining - units
    return thresholds


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost. Large corpora need wider keys."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        costs = _count_probes(width, distance) * (
            _ROW_COST + num_fingerprints / 2**width
        )
        thresholds = allocate_thresholds(np.tile(costs, (num_partitions, 1, 1)))
        return num_partitions * _ROW_COST + costs[thresholds[thresholds >= 0]].sum()

    return min(range(2, max(distance + 2, 3)), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_partitions: int
) -> list[np.ndarray]:
    """Greedily group correlated bits into partitions of near-equal width.

    ``cooccurrence[a, b]`` counts the fingerprints, out of ``total``, with both bits a and b set.
    """
    joint_probs = cooccurrence / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        members: list[int] = []
        while len(members) < width:
            affinity = abs_correlation[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(affinity.argmax()))
        partitions.append(np.array(members))
    return partitions


def _split_into_chunks(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _CHUNK_BITS))


def compute_chunk_histograms(
    partitions: list[np.ndarray], fingerprints: np.ndarray
) -> np.ndarray:
    """Compute a histogram per chunk of each partition. Their size is independent of the corpus."""
    bits = unpack_bits(fingerprints)
    values = [
        _value(bits, chunk)
        for partition in partitions
        for chunk in _split_into_chunks(partition)
    ]
    return np.concatenate(
        [np.bincount(value, minlength=_CHUNK_VALUES) for value in values]
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to estimate their candidate counts.

    ``rings[c, v, d]`` is the fraction of fingerprints with chunk c at Hamming distance d from v.
    """

    partitions: list[np.ndarray]
    distance: int
    total: int
    rings: np.ndarray

    @classmethod
    def from_counts(
        cls, partitions: list[np.ndarray], distance: int, counts: np.ndarray
    ) -> "SearchPlan":
        counts = counts.reshape(-1, _CHUNK_VALUES)
        total = int(counts[0].sum())
        rings = np.zeros((*counts.shape, distance + 1))
        rings[:, :, 0] = counts / max(total, 1)
        for bit in range(_CHUNK_BITS):
            rings[:, :, 1:] += rings[:, np.arange(_CHUNK_VALUES) ^ (1 << bit), :-1]
        return cls(partitions, distance, total, rings)

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return the threshold per partition and fingerprint, assuming chunks are independent."""
        rings, costs = iter(self.rings), []
        for partition in self.partitions:
            probs = np.tile(np.eye(1, self.distance + 1), (len(bits), 1))
            for chunk in _split_into_chunks(partition):
                ring = next(rings)[_value(bits, chunk)]
                prev_probs = probs
                probs = 0 * probs
                for flips in range(self.distance + 1):
                    probs[:, flips:] += (
                        prev_probs[:, : self.distance + 1 - flips] * ring[:, [flips]]
                    )
            candidates = self.total * probs.cumsum(axis=1)
            costs.append(
                candidates + _ROW_COST * _count_probes(len(partition), self.distance)
            )
        return allocate_thresholds(np.stack(costs))

    def buckets(self, fingerprints: np.ndarray):
        """Yield fingerprints, bucket keys and a flag: True for index entries, False for probes."""
        bits = unpack_bits(fingerprints)
        for partition_id, thresholds in enumerate(self.thresholds(bits)):
            partition = self.partitions[partition_id]
            bucket_keys = partition_id << 32 | _value(bits, partition)
            yield fingerprints, bucket_keys, True
            for flips in range(thresholds.max(initial=-1) + 1):
                probe_indices = np.flatnonzero(thresholds >= flips)
                for flipped_bits in combinations(range(len(partition)), flips):
                    mask = sum(1 << bit for bit in flipped_bits)
                    yield fingerprints[probe_indices], bucket_keys[
                        probe_indices
                    ] ^ mask, False

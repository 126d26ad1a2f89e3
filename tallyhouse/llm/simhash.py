"""Near-duplicate detection with SimHash fingerprints and pigeonring similarity search.

Split 64 bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a segment from which *every* chain of l consecutive segments differs in at most l * d / m
bits. See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).

Only a few combinations of segments can differ at the start of such a chain, and the remaining
segments form a bucket key. Within a bucket, longer chains prune the candidate pairs and the full
Hamming distance verifies the rest. The search has no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tallyhouse.llm.batches import Chunks, map_text_chunks
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.sources.scratch import materialize, stores_result

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Buckets larger than this are split into tiles, and each pair of tiles is compared independently.
TILE_ROWS = 512

_BITS = 64
_HASH_SEED = 42

# Comparing a fingerprint with this many others costs about as much as shuffling it once more.
_BUCKET_ROWS = 128


@stores_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A text shorter
    than a shingle is treated as one shingle, and long texts are not truncated. A null or empty text
    has fingerprint 0, which is matched like any other. Identical texts share a component. Null and
    duplicate ids are handled as in :func:`deduplicate_by_id`, other columns are ignored, and empty
    input returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(deduplicate_by_id(docs), shingle_words)
    )
    return cluster_fingerprints(fingerprints, max_distance, tile_rows)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise majority of the XXH64 shingle hashes.

    ASCII letters are lowercased, and shingles are weighted by frequency.
    """

    def hash_chunks(chunks: Chunks) -> Chunks:
        for ids, texts in chunks:
            yield ids, [_compute_simhash(text, shingle_words) for text in texts]

    return map_text_chunks(
        docs.select("doc_id", "text"), hash_chunks, "doc_id bigint, fingerprint bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are deduplicated before the search and represented by their smallest id.
    """
    ring = SegmentRing(max_distance)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells = _partition_into_cells(nodes, ring.probes_for(nodes.count()), tile_rows)
    edges = cells.mapInArrow(partial(_link_cells, ring), "node bigint, other bigint")
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


class SegmentRing:
    """A ring of 2d + 1 fingerprint segments for searching within Hamming distance d."""

    def __init__(self, max_distance: int):
        if not 0 <= 2 * max_distance < _BITS:
            raise ValueError(f"The distance must be from 0 to {_BITS // 2 - 1} bits")
        self.max_distance = max_distance
        self.size = 2 * max_distance + 1
        boundaries = [_BITS * i // self.size for i in range(self.size + 1)]
        self._segments = [
            (1 << high) - (1 << low) for low, high in pairwise(boundaries)
        ]
        starts = range(self.size)
        chains = [
            [self._mask(start, range(length)) for start in starts] for length in starts
        ]
        self._chains = np.array(chains, np.uint64)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs; near duplicates match under the mask of a viable start."""
        return [
            (start, self._mask(start, set(range(length)) - set(differing)))
            for differing in combinations(range(length), self.budget(length))
            if all(
                n_prior < self.budget(offset + 1)
                for n_prior, offset in enumerate(differing)
            )
            for start in range(self.size)
        ]

    def probes_for(self, row_count: int) -> list[tuple[int, int]]:
        """Return the probes of the shortest chain whose keys are wide enough for ``row_count``."""
        for length in range(2, self.size - 1, 2):
            probes = self.probes(length)
            if row_count <= _BUCKET_ROWS << min(mask.bit_count() for _, mask in probes):
                return probes
        return self.probes(max(self.size - 1, 1))

    def near(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indexes of pairs that pass every chain filter and the full distance check."""
        candidates = np.arange(len(diff_bits))
        # Skip odd lengths: the next even length has the same budget and is the stricter filter.
        for length in range(2, self.size, 2):
            chain_bits = (
                diff_bits[candidates] & self._chains[length][starts[candidates]]
            )
            candidates = candidates[np.bitwise_count(chain_bits) <= self.budget(length)]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]

    def _mask(self, start: int, offsets: Iterable[int]) -> int:
        return sum(self._segments[(start + offset) % self.size] for offset in offsets)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _partition_into_cells(
    nodes: DataFrame, probes: list[tuple[int, int]], tile_rows: int
) -> DataFrame:
    """Partition fingerprints into sorted, size-bounded cells; any two in a bucket share a cell."""
    starts, masks = zip(*probes)
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    bucket = xxhash64("probe", col("fingerprint").bitwiseAND(col("mask")))
    bucketed = nodes.select(
        "*", posexplode(lit(signed_masks)).alias("probe", "mask")
    ).select(
        bucket.alias("bucket"),
        lit(list(starts))[col("probe")].alias("start"),
        *nodes.columns,
    )
    tiles_needed = ceil(count("*") / tile_rows).alias("tiles")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(tiles_needed).filter(col("tiles") > 1)
    )

    n_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    other_tile = col("other")
    cell = xxhash64("bucket", least(tile, other_tile), greatest(tile, other_tile))
    return (
        bucketed.join(skewed_buckets, "bucket", "left")
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .select(cell.alias("cell"), "start", "fingerprint", "node")
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
    )


def _link_cells(
    ring: SegmentRing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges, buffering each batch's last cell as it may span batches."""
    buffered = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        buffered = rows[:, last_cell_start:]
        yield _build_spanning_edges(ring, *rows[:, :last_cell_start])
    yield _build_spanning_edges(ring, *buffered)


def _build_spanning_edges(
    ring: SegmentRing,
    cell: np.ndarray,
    start: np.ndarray,
    fingerprint: np.ndarray,
    node: np.ndarray,
) -> pa.RecordBatch:
    """Return at most one edge per node, preserving the components of the near-duplicate graph."""
    ids, node = np.unique(node, return_inverse=True)
    roots = np.arange(len(ids))
    left = np.arange(len(cell))
    remaining_in_cell = np.searchsorted(cell, cell, side="right") - left - 1
    for offset in range(1, remaining_in_cell.max(initial=0) + 1):
        left = left[remaining_in_cell[left] >= offset]
        diff_bits = (fingerprint[left] ^ fingerprint[left + offset]).view(np.uint64)
        matches = left[ring.near(diff_bits, start[left])]
        roots = _union_roots(roots, node[matches], node[matches + offset])
    non_roots = np.flatnonzero(ids[roots] != ids)
    return pa.record_batch({"node": ids[non_roots], "other": ids[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of nodes and compress paths so every node points directly to its root."""
    while (roots[left] != roots[right]).any():
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

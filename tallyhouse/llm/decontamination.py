"""Benchmark contamination detection using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's distinct shingles that
appear in the document. Unlike Jaccard similarity, it does not decrease with document length.

Each item is indexed by a bottom-k MinHash sketch: its k smallest shingle hashes, which form a
random sample of its shingles. Items are partitioned by size, and each partition's k slightly
exceeds the number of shingles its largest item may be missing. A document that contains an item
must therefore match several of its sketch hashes, so there are no false negatives and a common
phrase alone does not produce a candidate. Candidates are then verified against the exact shingles.
An item with fewer words than the shingle width becomes a single, narrower shingle, and documents
are shingled at every width present in the index.

The index is broadcast in blocks of bounded size, so the search never shuffles the documents.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, length

from tallyhouse.llm.batches import (
    Chunks,
    Tokens,
    map_text_chunks,
    run_hashes,
    shared_with_tasks,
)
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.operators.combine import create_literal_df, union_all
from tallyhouse.operators.ordering import add_running_total
from tallyhouse.sources.scratch import materialize, stores_result

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Bytes of item text per broadcast block, exceeded by at most one item. Each block costs one pass
# over the documents.
BLOCK_BYTES = 32 << 20

# Number of sketch hashes a true match is guaranteed to hit, unless the item is too short.
_GUARANTEED_SKETCH_HITS = 4
_FILTER_SLOTS = 1 << 22
_PUNCTUATION = string.punctuation.encode()

_SKETCH_SCHEMA = "item_id bigint, text binary, width int, size_class int, sketch array<bigint>, min_hits int"
_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint"
)


@stores_result
def contained_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all pairs of a document and a benchmark item (``item_id``, ``text``) that it contains.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio,
    ``containment``. Matching ignores case, ASCII punctuation and whitespace differences. An item
    shorter than a shingle, even a single word, matches wherever its words appear consecutively.
    Null texts and texts without words match nothing, and long texts are not truncated. Identical
    texts with different ids are reported separately. Every distinct item is searched for, even if
    its id is null or duplicated, as happens when test sets are combined. Null and duplicate
    document ids are handled as in :func:`deduplicate_by_id`. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    spark = docs.sparkSession
    threshold = Fraction(str(min_containment))
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    items = items.select("item_id", "text").distinct()
    sketches = materialize(
        map_text_chunks(
            items, partial(_build_sketches, shingle_words, threshold), _SKETCH_SCHEMA
        )
    )
    with_sizes = sketches.withColumn("bytes", length("text"))
    with_offsets = materialize(
        add_running_total(with_sizes, "bytes", ["width", "size_class", "item_id"])
    )
    block_col = floor(col("before") / block_bytes)

    match_dfs = [create_literal_df(spark, [], _MATCH_SCHEMA)]
    for (block_id,) in with_offsets.select(block_col).distinct().collect():
        with shared_with_tasks(
            spark, _InvertedIndex(with_offsets.filter(block_col == block_id).toArrow())
        ) as load:
            search = partial(_find_matches, load, threshold)
            match_dfs.append(materialize(map_text_chunks(docs, search, _MATCH_SCHEMA)))
    return union_all(match_dfs).withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


class _InvertedIndex:
    """Inverted index from sketch hash to items, for one block of items."""

    def __init__(self, sketches: pa.Table):
        self.ids = sketches["item_id"].to_pylist()
        self.texts = sketches["text"].to_pylist()
        self.widths = sketches["width"].to_numpy()
        self._min_hits = sketches["min_hits"].to_numpy()
        sketch = sketches["sketch"].combine_chunks()
        hashes = pc.list_flatten(sketch).to_numpy()
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = pc.list_parent_indices(sketch).to_numpy()[order]
        self._filter = np.zeros(_FILTER_SLOTS, bool)
        self._filter[hashes & (_FILTER_SLOTS - 1)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Prefilter hashes by index membership, with some false positives but no false negatives."""
        return self._filter[hashes & (_FILTER_SLOTS - 1)]

    def candidates(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return indices of the items of this shingle width with enough sketch hits in a document."""
        hashes = np.unique(hashes)
        starts, stops = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        sizes = stops - starts
        postings = np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        items, hits = np.unique(self._items[postings], return_counts=True)
        return items[(hits >= self._min_hits[items]) & (self.widths[items] == width)]


def _build_sketches(shingle_words: int, threshold: Fraction, chunks: Chunks) -> Chunks:
    def iter_sketch_rows(ids: Sequence[int], texts: Sequence[bytes]) -> Iterator[tuple]:
        for item_id, words in zip(ids, map(_normalize_words, texts)):
            width = min(shingle_words, len(words))
            hashes = np.unique(run_hashes(Tokens([words]).hashes, width).view(np.int64))
            if size := len(hashes):
                size_class = (size - 1).bit_length()
                sketch = hashes[
                    : _max_missing_shingles(1 << size_class, threshold)
                    + _GUARANTEED_SKETCH_HITS
                ]
                min_hits = len(sketch) - _max_missing_shingles(size, threshold)
                yield item_id, b" ".join(words), width, size_class, sketch, min_hits

    for columns in chunks:
        if rows := list(iter_sketch_rows(*columns)):
            yield list(zip(*rows))


def _find_matches(
    load: Callable[[], _InvertedIndex], threshold: Fraction, chunks: Chunks
) -> Chunks:
    index = load()
    widths = set(index.widths.tolist())

    def iter_matches(
        ids: Sequence[int], words: list, tokens: Tokens, width: int
    ) -> Iterator[tuple]:
        starts = tokens.run_starts(width)
        hashes = run_hashes(tokens.hashes, width)[starts].view(np.int64)
        hit_mask = index.may_hold(hashes)
        doc_indices, offsets = np.unique(
            tokens.owner[starts[hit_mask]], return_index=True
        )
        for doc_idx, doc_hashes in zip(
            doc_indices, np.split(hashes[hit_mask], offsets[1:])
        ):
            candidates = index.candidates(doc_hashes, width)
            doc_shingles = (
                _build_shingles(words[doc_idx], width) if len(candidates) else set()
            )
            for item_idx in candidates:
                item_shingles = _build_shingles(index.texts[item_idx].split(), width)
                if (n_shared := len(item_shingles & doc_shingles)) >= threshold * len(
                    item_shingles
                ):
                    yield ids[doc_idx], index.ids[item_idx], n_shared, len(
                        item_shingles
                    )

    for ids, texts in chunks:
        words = [_normalize_words(text) for text in texts]
        tokens = Tokens(words)
        for width in widths:
            if rows := list(iter_matches(ids, words, tokens, width)):
                yield list(zip(*rows))


def _max_missing_shingles(n_shingles: int, threshold: Fraction) -> int:
    return n_shingles - math.ceil(threshold * n_shingles)


def _normalize_words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(None, _PUNCTUATION)
        .split()
    )


def _build_shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))

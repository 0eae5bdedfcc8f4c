"""Vectorized computation of word n-gram sets and their MinHash LSH bands.

Texts are lowercased and split on whitespace. Each n-gram is stored as a 64-bit hash. A text with fewer than n words,
including an empty text, produces a single n-gram of all its words.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from logwharf.llm.buffers import pack, segment_positions, iter_batch_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The bands in which a set collides with a group are stored as a bitmask in a signed 64-bit integer.
MAX_BANDS = 63
_TEXT_BATCH_BYTES = 1 << 19
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 160
    ) -> "Banding":
        """Return the banding with the most rows (fewest false positives) that reaches ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, MAX_BANDS) + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )


def _mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    state = (state + values) * _ODD_MULTIPLIER
    return state ^ (state >> np.uint64(32))


def _build_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct n-gram hashes in one flat array, along with the per-text offsets."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
        encoded.indices.to_numpy()
    ]
    n_words = pc.list_value_length(words).to_numpy().astype(np.int64)
    padded = np.insert(
        hashes, np.repeat(np.cumsum(n_words), np.maximum(n - n_words, 0)), 0
    )
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        ngrams = _mix_hash(ngrams, padded[shift : shift + len(ngrams)])
    sizes = np.maximum(n_words, n) - n + 1
    ngrams = ngrams[
        np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * (n - 1), sizes)
    ]
    offsets = np.append(0, np.cumsum(sizes))
    for start, end in pairwise(offsets.tolist()):
        ngrams[start:end].sort()
    is_first = (ngrams != np.roll(ngrams, 1)) | (segment_positions(sizes) == 0)
    return ngrams[is_first], np.append(0, np.cumsum(is_first))[offsets]


def _compute_band_hashes(
    ngrams: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return a sets-by-bands hash matrix. Each hash is seeded with its band index to prevent matches across bands."""
    values = ngrams.astype(np.uint32)
    permuted = np.empty(len(ngrams), np.uint32)
    bands = np.tile(
        np.arange(banding.bands, dtype=np.uint64) << np.uint64(32),
        (len(offsets) - 1, 1),
    )
    for hash_idx in range(banding.bands * banding.rows):
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", hash_idx) | 1), out=permuted
        )
        band = hash_idx // banding.rows
        bands[:, band] = _mix_hash(
            bands[:, band], np.minimum.reduceat(permuted, offsets[:-1])
        )
    return bands.view(np.int64)


def ngram_set(text: Column, n: int) -> Column:
    """Return the n-grams of a non-null text as a binary value of sorted 64-bit hashes."""

    @arrow_udf("binary")
    def encode_ngram_sets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pack(*_build_ngram_sets(texts[part], n))
                for part in iter_batch_slices(texts, _TEXT_BATCH_BYTES)
            ]
        )

    return encode_ngram_sets(text)


def minhash_signature(text: Column, n: int, banding: Banding) -> Column:
    """Return a struct of the n-gram set's 128-bit hash (``set_id``), size (``n_grams``) and LSH ``bands``."""

    def iter_signatures(texts: pa.Array) -> Iterator[pa.Array]:
        for part in iter_batch_slices(texts, _TEXT_BATCH_BYTES):
            ngrams, offsets = _build_ngram_sets(texts[part], n)
            set_ids = [
                xxhash.xxh3_128_digest(ngrams[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            bands = pa.FixedSizeListArray.from_arrays(
                _compute_band_hashes(ngrams, offsets, banding).ravel(), banding.bands
            )
            fields = (
                pa.array(set_ids, pa.binary()),
                pa.array(np.diff(offsets)),
                bands.cast(pa.list_(pa.int64())),
            )
            yield pa.StructArray.from_arrays(fields, ["set_id", "n_grams", "bands"])

    @arrow_udf("set_id binary, n_grams long, bands array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(iter_signatures(texts)))

    return compute_signatures(text)


def count_shared_ngrams(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets. Each side is an (n-grams, offsets) tuple.

    Multiplies the two incidence matrices in column blocks, using only the n-grams present on both sides.
    """
    _, ngram_ids = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    ngram_ids = np.split(ngram_ids, [len(left[0])])
    size = sum(map(len, ngram_ids))
    is_shared = (np.bincount(ngram_ids[0], minlength=size) > 0) & (
        np.bincount(ngram_ids[1], minlength=size) > 0
    )
    column_idx = np.cumsum(is_shared) - 1
    n_shared = int(is_shared.sum())
    coords = []
    for side_ids, (_, offsets) in zip(ngram_ids, (left, right)):
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        shared_mask = is_shared[side_ids]
        coords.append(
            (len(offsets) - 1, rows[shared_mask], column_idx[side_ids[shared_mask]])
        )
    counts = np.zeros((coords[0][0], coords[1][0]), np.int64)
    block_width = math.ceil((1 << 20) / max(counts.shape))
    for start in range(0, n_shared, block_width):
        matrices = [
            np.zeros((n_sets, min(block_width, n_shared - start)), np.float32)
            for n_sets, _, _ in coords
        ]
        for matrix, (_, rows, columns) in zip(matrices, coords):
            in_block = (columns >= start) & (columns < start + block_width)
            matrix[rows[in_block], columns[in_block] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts

"""Per-language text likelihoods from naive Bayes over hashed byte trigrams, trained on labelled documents."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from logwharf.llm.buffers import iter_batch_slices, unpack
from logwharf.llm.corpus import text_or_empty

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SAMPLE_PER_LANGUAGE = 5_000

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING = 0.01
# Each byte is in three trigrams, which naive Bayes would count as three independent observations.
_NGRAM_OVERLAP = 3
_TEXT_BATCH_BYTES = 1 << 19
# Lowercases ASCII letters, maps other ASCII bytes to a space and leaves non-ASCII bytes unchanged.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        ord(chr(b).lower() if chr(b).isalpha() else " ") if b < 128 else b
        for b in range(256)
    ],
    np.uint32,
)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each byte (0 for non-letters) and the start offset of each text."""
    data, offsets = unpack(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    normalized = _BYTE_NORMALIZATION_TABLE[data]
    trigrams = np.roll(normalized, 1) << 16 | normalized << 8 | np.roll(normalized, -1)
    features = trigrams * np.uint32(2654435761) >> (32 - _FEATURE_BITS)
    return features * (normalized != ord(" ")), offsets[:-1]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], _TEXT_BATCH_BYTES)
    ):
        for label in chunk["label"].unique():
            features, _ = _extract_features(
                chunk["text"].filter(pc.equal(chunk["label"], label))
            )
            counts[label.as_py()] = counts.get(label.as_py(), 0) + np.bincount(
                features, minlength=_N_FEATURES
            )
    for label, totals in counts.items():
        feature_ids = np.flatnonzero(totals[1:]) + 1
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(feature_ids)),
                "feature": feature_ids,
                "n": totals[feature_ids],
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model whose ``weights`` hold one row of log probabilities per language.

    The last language, ``UNDETERMINED``, has a uniform feature distribution, so it scores highest for texts that fit no
    other language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def _score(self, texts: pa.Array) -> np.ndarray:
        features, starts = _extract_features(texts)
        indices = features.astype(np.intp)
        return np.stack(
            [np.add.reduceat(row.take(indices), starts) for row in self.weights], axis=1
        )

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array of the full text's log likelihood per language, or all zeros if it has no letters."""

        @arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    self._score(texts[row_slice])
                    for row_slice in iter_batch_slices(texts, _TEXT_BATCH_BYTES)
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                scores.ravel(), scores.shape[1]
            ).cast(pa.list_(pa.float64()))

        return score(coalesce(text, lit("")))


def _sample_by_label(labelled: DataFrame, sample_size: int) -> DataFrame:
    label_counts = dict(labelled.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} different labels")
    count_map = create_map(
        *(lit(item) for entry in label_counts.items() for item in entry)
    ).cast("map<string, bigint>")
    return labelled.filter(
        pmod(xxhash64("doc_id", "text"), count_map[col("label")]) < sample_size
    )


def train_language_model(
    docs: DataFrame, label_col: str = "lang", sample_size: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Train on about ``sample_size`` full texts per language, sampled by a hash of id and text.

    Unlabelled rows are ignored. If there is no labelled text, the model classifies every text as ``UNDETERMINED``.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("label"),
        text_or_empty().alias("text"),
        "doc_id",
    )
    sample = _sample_by_label(
        labelled.filter(col("label") != UNDETERMINED), sample_size
    )
    partial_counts = sample.mapInArrow(
        _count_features, "label string, feature long, n long"
    )
    totals = (
        partial_counts.groupBy("label", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = totals["label"].unique().sort()
    counts = np.full((len(languages) + 1, _N_FEATURES), _SMOOTHING)
    counts[
        pc.index_in(totals["label"], languages).to_numpy(), totals["feature"].to_numpy()
    ] += totals["n"].to_numpy()
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)) / _NGRAM_OVERLAP
    weights[:, 0] = 0
    return LanguageModel(
        (*languages.to_pylist(), UNDETERMINED), weights.astype(np.float32)
    )

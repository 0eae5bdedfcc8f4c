"""Best-fit packing of tokenized documents into training sequences.

The plan is computed from a length histogram, whose size depends on the sequence length rather than the corpus. Pieces
are then assigned to slots by joining on their rank among pieces of the same length. Based on Krell et al., "Efficient
Sequence Packing without Cross-contamination" (2021), and Ding et al., "Fewer Truncations Improve Language Modeling"
(2024).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from os import PathLike
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from logwharf.llm.buffers import pack, segment_positions, iter_batch_slices, unpack
from logwharf.llm.corpus import get_shuffle_partitions, text_or_empty
from logwharf.llm.word_tokenizer import WordTokenizer
from logwharf.storage.files import materialize

SEQUENCE_LENGTH = 4096
_TEXT_BATCH_BYTES = 1 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    end_id: int,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id``, zero-based ``piece``, ``start``, ``length`` and little-endian uint32 ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields only that id. Only documents longer than
    ``max_length`` are split, into full-length pieces and a remainder. Rows with null or duplicate ids are included.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its word cache.
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = WordTokenizer(broadcast.value["definition"])
        for chunk in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"], _TEXT_BATCH_BYTES)
        ):
            ids, offsets = unpack(
                broadcast.value["tokenizer"].encode(chunk["text"]), "<u4"
            )
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // max_length)
            doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_idx = segment_positions(n_pieces)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * max_length, max_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": pack(
                        np.insert(ids, offsets[1:], end_id),
                        np.append(0, np.cumsum(lengths)),
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class SlotRun(NamedTuple):
    """Slots in consecutive sequences, ``per_sequence`` in each, for same-length pieces starting at ``first_rank``."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], max_length: int) -> list[SlotRun]:
    """Compute a best-fit decreasing bin packing plan from a histogram of piece lengths.

    The best-fit sequence remains the best fit until it cannot hold another piece of that length, so groups of
    equal-capacity sequences are filled in one step. Each length adds at most three groups and each step at least halves
    a group's capacity, so the plan has at most about ``3 * max_length * log2(max_length)`` runs, regardless of counts.
    """
    if not all(length is not None and 0 < length <= max_length for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {max_length}")
    runs, groups, n_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            if (best_fit_idx := bisect_left(groups, (length,))) < len(groups):
                group = groups.pop(best_fit_idx)
            else:
                group = _OpenSequences(
                    max_length, n_sequences, -(-n_remaining // (max_length // length))
                )
                n_sequences += group.count
            per_seq = min(group.room // length, n_remaining)
            n_filled = min(group.count, n_remaining // per_seq)
            runs.append(
                SlotRun(
                    length,
                    n_placed,
                    n_filled * per_seq,
                    group.first,
                    per_seq,
                    max_length - group.room,
                )
            )
            n_placed += n_filled * per_seq
            if n_filled < group.count:
                insort(
                    groups,
                    _OpenSequences(
                        group.room, group.first + n_filled, group.count - n_filled
                    ),
                )
            if capacity := group.room - per_seq * length:
                insort(groups, _OpenSequences(capacity, group.first, n_filled))
    return runs


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length. To handle skew, rank within salted buckets and add cumulative offsets."""
    salt = pmod(
        xxhash64("row.doc_id", "row.piece"),
        lit(get_shuffle_partitions(pieces.sparkSession)),
    )
    salted = pieces.withColumn("cell", struct("length", salt.alias("salt")))
    offset_expr = F.sum("count").over(
        Window.partitionBy("cell.length").orderBy("cell.salt")
    ) - col("count")
    offsets = salted.groupBy("cell").count().select("cell", offset_expr.alias("before"))
    local_rank = (
        row_number().over(Window.partitionBy("cell").orderBy("row.doc_id", "row.piece"))
        - 1
    )
    return (
        salted.withColumn("within", local_rank)
        .join(offsets, "cell")
        .withColumn("rank", expr("before + within"))
    )


def pack_pieces(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    Existing columns with those two names are replaced. Offsets are contiguous from 0 within a sequence, and every row
    gets its own slot, including duplicates. Equal-length pieces are interchangeable and are distributed by a hash of
    their id. Empty input gives an empty result.
    """
    # Use zstd: token ids have few repeats for Snappy to exploit, but compress well with entropy coding.
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select("length", struct("*").alias("row")),
        "zstd",
    )
    runs = plan_slots(dict(pieces.groupBy("length").count().collect()), max_length)
    columns = np.array(runs, np.int64).reshape(-1, len(SlotRun._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRun._fields, columns)))
    )
    return (
        _rank_within_length(pieces)
        .join(F.broadcast(plan), "length")
        .withColumn("slot", expr("rank - first_rank"))
        .filter("slot >= 0 AND slot < n_slots")
        .selectExpr(
            "row.*",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )

"""Cross-document line deduplication using an LSM-style index of line hashes.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. A key with at least ``min_length`` code
points that appears in at least ``min_docs`` documents is kept only in the document with the largest id.
"""

import sys

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sequence,
    size,
    split,
    transform,
)

from logwharf.llm.corpus import (
    wrap_rows,
    split_by_id_range,
    text_version,
    unwrap_rows,
    text_or_empty,
)
from logwharf.llm.lookups import join_lookup
from logwharf.llm.sorted_runs import SortedRuns, compute_bucket_count
from logwharf.storage.files import Location, scratch_folder, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_LENGTH = 40
MIN_DOCS = 5


def hash_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``version``, zero-based ``line_no`` and 128-bit ``digest`` for keys meeting ``min_length``."""

    def hash_batches(batches):
        for batch in batches:
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            key_idx = pc.indices_nonzero(
                pc.greater_equal(pc.utf8_length(keys), min_length)
            ).cast(pa.int32())
            doc_idx = pc.list_parent_indices(lines).take(key_idx)
            digests = map(
                xxhash.xxh3_128_digest,
                keys.take(key_idx).cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "version": batch["version"].take(doc_idx),
                    "line_no": pc.subtract(key_idx, lines.offsets.take(doc_idx)),
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), text_version(), text_or_empty().alias("text")
    )
    return materialize(
        texts.mapInArrow(
            hash_batches, "doc_id long, version long, line_no int, digest binary"
        )
    )


class LineIndex(SortedRuns):
    """Index of each key's document count (``n_docs``, exact up to ``min_docs``) and largest document id.

    Each batch adds a sorted run to level 0, and every ``fan_in`` runs in a level are compacted into one run in the
    next. This keeps both write amplification and the number of runs read per batch logarithmic.
    """

    def __init__(
        self,
        folder: Location,
        n_buckets: int,
        min_docs: int = MIN_DOCS,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("a compaction merges at least two runs")
        super().__init__(
            folder, "n_docs bigint, keep_id bigint", n_buckets, min_docs=min_docs
        )
        self._min_docs, self._fan_in = min_docs, fan_in

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Idempotently index a batch of ``hash_lines`` output. Its documents must not appear in any other batch.

        A sort-merge anti-join skips keys whose result the batch cannot change: those for which an existing run already
        has at least ``min_docs`` documents and a larger ``keep_id``. Batches may arrive in any order.
        """
        if batch_id not in self.batches:
            doc_keys = lines.select("digest", "doc_id").distinct()
            batch_entries = self._bucketed(
                _merged(
                    doc_keys.selectExpr("digest", "1L AS n_docs", "doc_id AS keep_id")
                )
            )
            known_duplicates = self.entries().filter(col("n_docs") >= self._min_docs)
            known_duplicates = known_duplicates.selectExpr(
                "digest AS known", "keep_id AS kept_by"
            ).hint("merge")
            updates = batch_entries.join(
                known_duplicates,
                expr("digest = known AND keep_id < kept_by"),
                "left_anti",
            )
            level_zero, *higher_levels = self.levels
            self._commit(
                [[*level_zero, self._write_run(updates)], *higher_levels], batch_id
            )
        self._compact()

    def _compact(self) -> None:
        while full_levels := [
            depth
            for depth, level in enumerate(self.levels)
            if len(level) >= self._fan_in
        ]:
            depth, levels = full_levels[0], self.levels
            if depth + 1 == len(levels):
                levels.append([])
            levels[depth + 1].append(
                self._write_run(_merged(self.entries(levels[depth])))
            )
            levels[depth] = []
            self._commit(levels)

    def surplus_lines(self, lines: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``version`` and the ``dropped`` line numbers, based on all batches indexed so far."""
        duplicate_keys = (
            _merged(self.entries())
            .filter(col("n_docs") >= self._min_docs)
            .drop("n_docs")
        )
        duplicates = join_lookup(lines, duplicate_keys, ["digest"], "inner").filter(
            "NOT (doc_id <=> keep_id)"
        )
        return duplicates.groupBy("doc_id", "version").agg(
            collect_set("line_no").alias("dropped")
        )


def _merged(entries: DataFrame) -> DataFrame:
    return entries.groupBy("digest").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id")
    )


def find_duplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_docs: int = MIN_DOCS,
    n_batches: int = 4,
) -> DataFrame:
    """Build a new index over the corpus in descending id ranges and return its ``LineIndex.surplus_lines``.

    Rows with the same id count as one document, and a null id is treated as the smallest.
    """
    lines = hash_lines(docs, min_length)
    with LineIndex(
        scratch_folder(docs.sparkSession, "lines"),
        compute_bucket_count(lines),
        min_docs,
    ) as index:
        for batch_idx, batch in enumerate(
            reversed(split_by_id_range(lines, n_batches))
        ):
            index.add(f"range-{batch_idx}", batch)
        return index.surplus_lines(lines)


def _with_lines_dropped(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    rows = join_lookup(wrap_rows(docs), duplicates, ["doc_id", "version"]).withColumn(
        "lines", split(text_or_empty(), "\n")
    )
    keep_idx = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return rows.withColumn(
        "shortened", array_join(transform(keep_idx, lambda i: col("lines")[i]), "\n")
    )


def drop_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the lines in ``duplicates`` and return ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` per input row.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty. There is no limit
    on text length. Duplicate rows each get the same result. Empty input gives an empty result.
    """
    return _with_lines_dropped(docs, duplicates).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        coalesce("shortened", text_or_empty()).alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Remove duplicate lines as in ``drop_lines``, keeping all rows and columns. Rows with none are unchanged."""
    return unwrap_rows(
        _with_lines_dropped(docs, find_duplicate_lines(docs, min_length, min_docs)),
        col("shortened"),
    )

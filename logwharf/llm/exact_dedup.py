"""Exact deduplication against a persistent index of text digests. Only built-in functions are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from logwharf.llm.corpus import wrap_rows, split_by_id_range, unwrap_rows, text_or_empty
from logwharf.llm.lookups import join_lookup, filter_by_decisions
from logwharf.llm.sorted_runs import SortedRuns, compute_bucket_count
from logwharf.storage.files import Location, scratch_folder, materialize

# Any run of ASCII white space but a lone space, which is by far the most common and needs no replacing.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def _text_digest() -> Column:
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " "), 256)
    ).alias("digest")


def digest_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 ``digest`` of the text with each run of white space as one space, and a ``row_tag``.

    The rows are stored, so texts are read once and never shuffled. The tag tells repeated rows apart.
    """
    return materialize(
        docs.select(
            "doc_id", _text_digest(), monotonically_increasing_id().alias("row_tag")
        )
    )


class DigestIndex(SortedRuns):
    """Each digest ever seen, with the ``keep_id`` of the document that brought it first. One run per batch."""

    def __init__(self, folder: Location, n_buckets: int):
        super().__init__(folder, "keep_id bigint", n_buckets)

    def add(self, batch: str, digests: DataFrame) -> DataFrame:
        """Append the rows of ``digest_texts`` whose text is new, and return their ``digest`` and ``keep_id``.

        Within a batch the smallest id wins. A batch that is in the index already is not added again and gives the
        answer it gave then, so a stopped job can simply be rerun.
        """
        if batch not in self.batches:
            firsts = self._bucketed(
                digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
            )
            unseen = firsts.join(self.entries().hint("merge"), "digest", "left_anti")
            self._commit([[*self.runs, self._write_run(unseen)]], batch)
        return self.entries([self.runs[self.batches.index(batch)]])

    def judge(self, digests: DataFrame) -> DataFrame:
        """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for rows that have been added.

        ``group_size`` counts among the given rows.
        """
        groups = digests.groupBy("digest").agg(
            count("*").alias("group_size"), F.min(_dedup_order()).alias("first")
        )
        # A text that occurs once and is its own keeper needs no entry, which leaves a far smaller table to look up.
        copied = groups.join(self.entries().hint("merge"), "digest").filter(
            (col("group_size") > 1) | ~col("keep_id").eqNullSafe(col("first.doc_id"))
        )
        rows = join_lookup(
            digests,
            copied.select("digest", "keep_id", "group_size", "first.tag"),
            ["digest"],
        )
        is_alone = col("group_size").isNull()
        is_keeper = col("keep_id").eqNullSafe(col("doc_id")) & (
            col("tag") == col("row_tag")
        )
        return rows.select(
            "doc_id",
            when(is_alone, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (is_alone | is_keeper).alias("kept"),
            "digest",
        )


def _dedup_order() -> Column:
    return struct(
        col("doc_id").isNull().alias("has_no_id"), "doc_id", col("row_tag").alias("tag")
    )


def find_exact_duplicates(docs: DataFrame, n_batches: int = 3) -> DataFrame:
    """The rows of ``DigestIndex.judge`` for a whole corpus, which is fed to a new index in ascending ranges of ids.

    Of texts that are equal up to runs of white space, the one with the smallest id is ``kept``. Null and empty texts
    are equal; length does not matter. Every input row gets a row, and of repeated rows only one is kept. A row without
    an id is kept only if no copy has one. An empty table gives an empty result.
    """
    digests = digest_texts(docs)
    batches = split_by_id_range(digests.filter("doc_id IS NOT NULL"), n_batches)
    if not (without_id := digests.filter("doc_id IS NULL")).isEmpty():
        batches.append(without_id)
    with DigestIndex(
        scratch_folder(docs.sparkSession, "digests"), compute_bucket_count(digests)
    ) as index:
        for number, batch in enumerate(batches):
            index.add(f"range-{number}", batch)
        return index.judge(digests)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that ``find_exact_copies`` keeps, with all their columns and their texts as they were."""
    verdicts = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .withColumnRenamed("kept", "stays")
    )
    return unwrap_rows(
        filter_by_decisions(
            wrap_rows(docs).select("doc_id", _text_digest(), "row"),
            verdicts,
            ["doc_id", "digest"],
        )
    )

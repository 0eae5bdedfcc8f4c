"""Byte-level BPE with tiktoken and a local rank file.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers so that a trainer
can memory-map them. Encoding and decoding are row-wise and need no shuffle.
"""

import base64
import re
import sys
from collections.abc import Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from logwharf.llm.corpus import text_or_empty

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pre-tokenization pattern. Byte pairs are merged only within contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 16

# The characters that ``\s`` matches in SPLIT_PATTERN: the Unicode White_Space property.
_WHITESPACE = "\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
# ASCII punctuation except the apostrophe, plus the ideographic and full-width commas and full stops.
_PUNCTUATION = r"!-&(-/:-@\[-`{-~、。，．"
# Positions that end a pre-token regardless of context: before the last whitespace character preceding other text, and
# between punctuation and an ASCII letter, a digit or a common ideograph.
_CHUNK_BOUNDARY = re.compile(
    rf"(?=[{_WHITESPACE}][^{_WHITESPACE}])|(?<=[{_PUNCTUATION}])(?=[0-9A-Za-z一-龥])"
)


def split_into_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split ``text`` without changing its tokens. Each chunk ends at the first safe boundary after ``chunk_chars``."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _CHUNK_BOUNDARY.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def load_encoding(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Build an encoding with no special tokens from rank file contents (one Base64 token and its rank per line)."""
    fields = rank_lines.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class _ChunkEncoder:
    def __init__(self, rank_lines: bytes):
        self._rank_lines = rank_lines
        self._ordinary = load_encoding(rank_lines)
        self._blank = None

    def ids_of(self, chunk: str) -> list[int]:
        """Encode a chunk into token ids.

        A long whitespace run can only occur at the end of a chunk. It is a single pre-token that is too large for the
        split pattern, so it is encoded separately.
        """
        end = len(chunk.rstrip(_WHITESPACE))
        if len(chunk) - end < CHUNK_CHARS:
            return self._ordinary.encode_ordinary(chunk)
        self._blank = self._blank or load_encoding(self._rank_lines, r"\s+")
        return self._ordinary.encode_ordinary(
            chunk[:end]
        ) + self._blank.encode_ordinary(chunk[end:])


def encode_texts(
    docs: DataFrame, rank_file: str | PathLike, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each ``text`` in full, adding or replacing the ``ids`` and ``n_tokens`` columns.

    Null and empty texts produce no ids. Long texts are encoded in chunks, with the same result. Other columns may be
    null, duplicate rows are preserved and empty input gives empty output. The rank file is broadcast, so executors
    need no local copy.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_chunk = _ChunkEncoder(ranks_broadcast.value).ids_of

        def encode_text(text: str) -> bytes:
            return b"".join(
                np.array(encode_chunk(chunk), "<u4").tobytes()
                for chunk in split_into_chunks(text, chunk_chars)
            )

        for texts in batches:
            yield pa.array((encode_text(text.as_py()) for text in texts), pa.binary())

    # Mark the UDF nondeterministic, or Spark would inline it and re-encode in every expression that uses its result.
    encoded = docs.withColumn("ids", encode.asNondeterministic()(text_or_empty()))
    return encoded.withColumn("n_tokens", expr("octet_length(ids) DIV 4"))


def decode_ids(df: DataFrame, rank_file: str | PathLike) -> DataFrame:
    """Decode ``ids`` into raw bytes in a ``decoded`` column. Null ids decode to null.

    The bytes are not decoded as UTF-8, since a token sequence may start or end inside a character. An id missing from
    the rank file fails the job.
    """
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_bytes = load_encoding(ranks_broadcast.value).decode_bytes

        def decode_buffer(packed_ids: pa.Buffer) -> bytes:
            ids = np.frombuffer(packed_ids, "<u4")
            return b"".join(
                decode_bytes(ids[i : i + CHUNK_CHARS].tolist())
                for i in range(0, len(ids), CHUNK_CHARS)
            )

        for batch in batches:
            yield pa.array(
                (
                    decode_buffer(ids.as_buffer()) if ids.is_valid else None
                    for ids in batch
                ),
                pa.binary(),
            )

    return df.withColumn("decoded", decode("ids"))

"""Read lines from gzip files that may be corrupt.

Spark's text reader either fails on a truncated file or silently returns partial data, and it accepts invalid UTF-8.
Ingestion must be all-or-nothing per file, so tasks decompress the files themselves, chunk by chunk, and Arrow splits
the text into lines. A file's text is buffered until the whole file has been validated. An intact file is decompressed
a second time only if it exceeds the buffer limit.

Each input row is a file, with ``file_path``, ``length``, ``content`` and optionally ``uri``. A file that has a ``uri``
may be too large to fit in a row: its task then reads it directly from storage, as described in ``direct_reads``.
"""

import codecs
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from logwharf.sources.direct_reads import resolve_filesystem, get_storage_settings

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGE_FILE_BYTES = 32 << 20
MAX_ROW_BYTES = 512 << 20
MAX_HELD_TEXT_BYTES = 128 << 20
_LINE_COLUMNS = {"is_damaged": pa.bool_(), "line_no": pa.int64(), "line": pa.binary()}
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_PIECE_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 100

# Yields a file's bytes in chunks, restarting from the beginning on each call.
_Content = Callable[[], Iterator[bytes]]
# Maps a file's content to (is_damaged, blocks of lines to emit).
_Reader = Callable[[_Content], tuple[bool, Iterable[bytes]]]


def _read_chunks(
    held: pa.BinaryScalar, uri: pa.StringScalar, settings: Mapping[str, str]
) -> Iterator[bytes]:
    if held.is_valid:
        file = pa.BufferReader(held.as_buffer())
    else:
        file_system, path = resolve_filesystem(uri.as_py(), settings)
        file = file_system.open_input_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        )
    with file:
        yield from iter(partial(file.read, _PIECE_BYTES), b"")


def _inflate(content: _Content) -> Iterator[bytes]:
    """Yield all recoverable data from a gzip file's members, then raise ``zlib.error`` if it is truncated or corrupt."""
    decompressor = None
    for chunk in content():
        while chunk:
            if decompressor is not None and decompressor.eof:
                # Treat zero bytes after a member as padding, as the gzip tool does.
                if not (chunk := chunk.lstrip(b"\0")):
                    break
                decompressor = None
            decompressor = decompressor or zlib.decompressobj(_GZIP_FORMAT)
            snapshot = decompressor.copy()
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                # The failed call dropped the output preceding the error; retry byte by byte to recover it.
                yield from (
                    snapshot.decompress(chunk[i : i + 1]) for i in range(len(chunk))
                )
                raise
            chunk = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise zlib.error("the file is cut off")


def _check_and_inflate(content: _Content) -> tuple[bool, Iterable[bytes]]:
    """Return whether a file is damaged, along with as much of its text as can be decompressed."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    buffered = []
    total_bytes = 0
    is_damaged = False
    try:
        for chunk in _inflate(content):
            if (total_bytes := total_bytes + len(chunk)) <= MAX_HELD_TEXT_BYTES:
                buffered.append(chunk)
            decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except (zlib.error, UnicodeDecodeError):
        is_damaged = True
    return is_damaged, (
        _inflate(content)
        if is_damaged or total_bytes > MAX_HELD_TEXT_BYTES
        else buffered
    )


def _iter_line_blocks(
    chunks: Iterable[bytes], *, keep_unfinished: bool
) -> Iterator[bytes]:
    """Yield blocks of complete, LF-separated lines, each without its trailing newline."""
    partial_line = []
    try:
        for chunk in chunks:
            if end := chunk.rfind(b"\n") + 1:
                yield b"".join([*partial_line, chunk[:end]]).replace(b"\r\n", b"\n")[
                    :-1
                ]
                partial_line = []
            partial_line.append(chunk[end:])
    except zlib.error:
        return
    if keep_unfinished and any(partial_line):
        yield b"".join(partial_line)


def _read_intact(content: _Content) -> tuple[bool, Iterable[bytes]]:
    is_damaged, chunks = _check_and_inflate(content)
    return is_damaged, (
        () if is_damaged else _iter_line_blocks(chunks, keep_unfinished=True)
    )


def _read_damaged(content: _Content) -> tuple[bool, Iterable[bytes]]:
    is_damaged, chunks = _check_and_inflate(content)
    return is_damaged, (
        _iter_line_blocks(chunks, keep_unfinished=False) if is_damaged else ()
    )


def _split_into_lines(files: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    """Explode (index in ``files``, is_damaged, first line_no, text) blocks into one row per line, file columns first.

    Line 0 is a marker row for the file itself, with null ``line_no`` and ``line``.
    """
    file_indices, is_damaged, first_line_nos, texts = zip(*blocks)
    lines = pc.split_pattern(pa.array(texts, pa.binary()), "\n")
    block_indices = pc.list_parent_indices(lines).to_numpy()
    line_no = (np.array(first_line_nos) - lines.offsets.to_numpy()[:-1])[
        block_indices
    ] + np.arange(len(block_indices))
    columns = (
        pa.array(is_damaged).take(block_indices),
        pa.array(line_no, mask=line_no == 0),
        pc.if_else(line_no == 0, None, lines.flatten()),
    )
    file_metadata = files.take(np.array(file_indices)[block_indices])
    return pa.record_batch(
        [*file_metadata.columns, *columns], names=[*files.column_names, *_LINE_COLUMNS]
    )


def _decompress_batches(
    read: _Reader, settings: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.drop_columns(["content", "uri"])
        blocks = []
        batch_bytes = 0
        for file_index, (inline_content, uri) in enumerate(
            zip(batch["content"], batch["uri"])
        ):
            is_damaged, texts = read(
                partial(_read_chunks, inline_content, uri, settings)
            )
            line_no = 0
            for text in chain([b""], texts):
                blocks.append((file_index, is_damaged, line_no, text))
                n_lines = text.count(b"\n") + 1
                line_no = line_no + n_lines
                batch_bytes = batch_bytes + len(text) + n_lines * _ROW_OVERHEAD_BYTES
                if batch_bytes >= _BATCH_BYTES:
                    yield _split_into_lines(files, blocks)
                    blocks, batch_bytes = [], 0
        if blocks:
            yield _split_into_lines(files, blocks)


def _decompress_files(
    files: DataFrame, read: _Reader, carried: Sequence[str] = ()
) -> DataFrame:
    metadata_schema = files.select("file_path", *carried).schema
    schema = StructType(
        [*metadata_schema, *from_arrow_schema(pa.schema(_LINE_COLUMNS))]
    )
    length = col("length")
    decompress = partial(
        _decompress_batches,
        read,
        get_storage_settings(files.sparkSession) if "uri" in files.columns else {},
    )

    def select_inline_files(condition: Column) -> DataFrame:
        return files.where(condition).select(
            *metadata_schema.names, "content", lit(None).cast("string").alias("uri")
        )

    def extract_lines(files_df: DataFrame) -> DataFrame:
        return files_df.mapInArrow(decompress, schema).withColumn(
            "line", col("line").cast("string")
        )

    large_files = select_inline_files(length > LARGE_FILE_BYTES)
    if "uri" in files.columns:
        direct_read_files = files.where(length > MAX_ROW_BYTES).select(
            *metadata_schema.names, lit(None), "uri"
        )
        large_files = select_inline_files(
            length.between(LARGE_FILE_BYTES + 1, MAX_ROW_BYTES)
        ).union(direct_read_files)
    # Gzip is not splittable, so one task decompresses each file. Repartition the lines of large files for later stages.
    return extract_lines(select_inline_files(length <= LARGE_FILE_BYTES)).union(
        extract_lines(large_files).repartition("file_path", "line_no")
    )


def decompress_intact_files(files: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the lines of the ``files`` that are complete gzip files containing valid UTF-8.

    The output has ``file_path``, the ``carried`` passthrough columns, ``is_damaged``, ``line_no`` (1-based) and
    ``line`` (without LF or CRLF). Each file also gets a marker row with null ``line_no`` and ``line``, so that damaged
    and empty files still appear in the output.
    """
    return _decompress_files(files, _read_intact, carried)


def decompress_damaged_files(files: DataFrame) -> DataFrame:
    """Recover the complete, valid UTF-8 lines of damaged ``files``, with the schema of ``decompress_intact_files``."""
    is_readable = col("line").isNull() | is_valid_utf8("line")
    return _decompress_files(files, _read_damaged).where(
        col("is_damaged") & is_readable
    )

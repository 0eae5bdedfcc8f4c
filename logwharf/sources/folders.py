"""Read whole files as rows with ``path``, ``length``, ``content`` and a percent-encoded ``uri``.

File content is only read if the query plan uses the ``content`` column.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logwharf.storage.files import Location

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_URI_EXPR = "_metadata.file_path AS uri"


def read_files(spark: SparkSession, folders: Sequence[str], pattern: str) -> DataFrame:
    """Recursively read files in ``folders`` matching a glob pattern. The result is empty if ``folders`` is empty."""
    if not folders:
        return spark.createDataFrame([], f"{_BINARY_FILE_SCHEMA}, uri string")
    files = spark.read.format("binaryFile").load(
        list(folders), pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return files.selectExpr("*", _URI_EXPR)


def list_files(folder: Location, pattern: str) -> list[str]:
    """List the paths ``read_files`` finds, relative to ``folder``. Spark lists large directory trees in parallel."""
    paths = (
        folder.relative(unquote(uri))
        for uri in read_files(folder.spark, [folder.uri], pattern).inputFiles()
    )
    return sorted(path for path in paths if "/_" not in f"/{path}")


def watch_files(folder: Location, pattern: str, **rate_limit: int) -> DataFrame:
    """Stream files that arrive in ``folder`` or its subfolders. ``rate_limit`` is passed as a Spark source option."""
    return (
        folder.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(pathGlobFilter=pattern, recursiveFileLookup="true", **rate_limit)
        # By default Spark ignores files more than a week older than the newest one, which could skip restored files.
        .option("maxFileAge", "36500d")
        .load(folder.uri)
        .selectExpr("*", _URI_EXPR)
    )


def read_dumps(folder: Location) -> DataFrame:
    """Read the JSON record dumps written by failed flushes, as ``dump_file`` and ``content`` columns."""
    files = read_files(folder.spark, [folder.uri], "*.json")
    return files.select(col("path").alias("dump_file"), col("content").cast("string"))

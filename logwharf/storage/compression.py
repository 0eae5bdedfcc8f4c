"""Supported Parquet compression codecs."""

from pyspark.sql import SparkSession

DEFAULT_CODEC = "snappy"
BUILT_IN_CODECS = ("snappy", "gzip", "zstd")
_BROTLI_CLASS = "org.apache.hadoop.io.compress.BrotliCodec"


def validate_codec(spark: SparkSession, codec: str) -> str:
    """Return ``codec`` in lowercase. Raise if it is unavailable, so that a job fails before writing anything."""
    codec = codec.lower()
    if codec == "brotli":
        if not getattr(spark._jvm, "org.apache.spark.util.Utils").classIsLoadable(
            _BROTLI_CLASS
        ):
            raise ValueError(
                f"brotli needs {_BROTLI_CLASS} on the cluster's class path"
            )
    elif codec not in BUILT_IN_CODECS:
        raise ValueError(
            f"unknown codec {codec!r}: use {', '.join(BUILT_IN_CODECS)} or brotli"
        )
    return codec

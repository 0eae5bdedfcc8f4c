"""Read files directly in Python tasks, using the endpoints and credentials in the cluster's Hadoop configuration.

Used for files too large to fit in a row. Hadoop's credential providers are Java classes, so when no keys are
configured, PyArrow resolves its own credentials from the environment or the instance role.
"""

import sys
from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3A settings to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SETTINGS = (*_S3_OPTIONS, "connection.ssl.enabled", "path.style.access")
# Client settings needed to resolve the NameNodes of an HDFS nameservice.
_HDFS_SETTINGS = r"dfs\.(nameservices|ha\.namenodes\.|namenode\.rpc-address\.|client\.failover\.proxy\.provider\.)"


def get_storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop settings that ``resolve_filesystem`` uses."""
    pattern = (
        rf"^(fs\.s3a\.(bucket\..+\.)?({'|'.join(_S3_SETTINGS)})$|{_HDFS_SETTINGS})"
    )
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getValByRegex(pattern)
    )


def s3_options(bucket: str, settings: Mapping[str, str]) -> dict[str, str | bool]:
    """Build the arguments for PyArrow's ``S3FileSystem``. As in Hadoop, per-bucket settings override global ones."""
    resolved = {
        name: settings.get(
            f"fs.s3a.bucket.{bucket}.{name}", settings.get(f"fs.s3a.{name}", "")
        ).strip()
        for name in _S3_SETTINGS
    }
    return {
        **{
            option: resolved[name]
            for name, option in _S3_OPTIONS.items()
            if resolved[name]
        },
        "scheme": (
            "http" if resolved["connection.ssl.enabled"].lower() == "false" else "https"
        ),
        "force_virtual_addressing": bool(resolved["endpoint"])
        and resolved["path.style.access"].lower() != "true",
    }


def resolve_filesystem(
    uri: str, settings: Mapping[str, str]
) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded ``uri`` to a PyArrow filesystem and a path within it."""
    parts = urlsplit(uri)
    if parts.scheme in ("s3", "s3a"):
        return fs.S3FileSystem(
            **s3_options(parts.netloc, settings)
        ), parts.netloc + unquote(parts.path)
    if parts.scheme == "hdfs":
        host = parts.netloc.partition(":")[0] or "default"
        return fs.HadoopFileSystem(
            host, parts.port or 0, extra_conf=dict(settings)
        ), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)

"""Tests that Hadoop settings are passed to PyArrow. Endpoints and keys are fake, and no remote storage is contacted."""

from unittest.mock import Mock

from pyarrow import fs

from logwharf.sources.direct_reads import (
    resolve_filesystem,
    s3_options,
    get_storage_settings,
)


def get_store_settings(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return get_storage_settings(session)


def test_per_bucket_settings_override_global_settings(spark):
    conf = {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "for-all",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.bucket.app.logs.secret.key": "for-logs",
        "fs.s3a.bucket.app.logs.connection.ssl.enabled": "false",
    }
    settings = get_store_settings(spark, conf)
    global_options = {
        "endpoint_override": "store.example:9000",
        "region": "eu-west-1",
        "access_key": "made-up",
        "secret_key": "for-all",
        "scheme": "https",
        "force_virtual_addressing": False,
    }
    assert s3_options("other", settings) == global_options
    expected_fs = fs.S3FileSystem(
        **global_options | {"secret_key": "for-logs", "scheme": "http"}
    )
    assert resolve_filesystem("s3a://app.logs/day=01/a%20b+.gz", settings) == (
        expected_fs,
        "app.logs/day=01/a b+.gz",
    )


def test_hdfs_nameservice_uses_namenode_settings(spark, monkeypatch):
    monkeypatch.setattr(fs, "HadoopFileSystem", Mock())
    conf = {
        "dfs.nameservices": "Lake",
        "dfs.ha.namenodes.Lake": "a",
        "dfs.namenode.rpc-address.Lake.a": "a.example:1",
    }
    assert (
        resolve_filesystem(
            "hdfs://Lake/exports/a%25.gz", get_store_settings(spark, conf)
        )[1]
        == "/exports/a%.gz"
    )
    call = fs.HadoopFileSystem.call_args
    assert (
        call.args == ("Lake", 0) and conf.items() <= call.kwargs["extra_conf"].items()
    )

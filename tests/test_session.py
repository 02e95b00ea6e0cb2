from types import SimpleNamespace

import pytest

from gridtarn.errors import LakeError
from gridtarn.operators.joins import BROADCAST_LIMIT_SETTING
from gridtarn.session import build_session, get_store_settings, fork_session
from gridtarn.sources.scratch import create_scratch_folder, snapshot
from gridtarn.sources.storage import OwnedFolder


def test_store_settings_are_read_from_environment():
    # Dummy credentials and endpoint, for testing only.
    environment = {
        "AWS_ACCESS_KEY": "made-up-key",
        "AWS_SECRET_KEY": "made-up-secret",
        "AWS_ENDPOINT": "https://store.example",
        "AWS_REGION": "nowhere-1",
    }
    assert get_store_settings(environment) == {
        "spark.hadoop.fs.s3a.access.key": "made-up-key",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.endpoint.region": "nowhere-1",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true",
    }
    assert get_store_settings({}) == {}
    with pytest.raises(ValueError, match="together"):
        get_store_settings({"AWS_ACCESS_KEY": "made-up-key"})


def test_endpoint_is_applied_to_existing_session(spark, configure, monkeypatch):
    # Dummy endpoint, for testing only.
    monkeypatch.setenv("AWS_ENDPOINT", "http://store.example")
    configure("spark.sql.session.timeZone", "UTC")
    configure("fs.s3a.endpoint", "")
    hadoop_conf = build_session()._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get("fs.s3a.endpoint") == "http://store.example"
    assert hadoop_conf.get("fs.s3a.connection.ssl.enabled") == "false"


def test_forked_session_inherits_config_without_modifying_parent(spark, configure):
    configure("spark.sql.shuffle.partitions", 3)
    configure(BROADCAST_LIMIT_SETTING, 5)
    forked_session = fork_session(spark, {"spark.sql.files.maxRecordsPerFile": "7"})
    assert forked_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert forked_session.conf.get(BROADCAST_LIMIT_SETTING) == "5"
    assert forked_session.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_snapshots_are_written_to_shared_checkpoint_dir(spark):
    with snapshot(spark.range(10)) as materialized:
        assert materialized.rows == 10
        assert all(
            spark.conf.get("spark.checkpoint.dir") in file
            for file in materialized.frame.inputFiles()
        )
    assert not materialized.folder.exists(materialized.folder.path)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_scratch_folder(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        create_scratch_folder(stub_spark, "rows")


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))

"""Tests for SparkSession configuration handling and shared folder resolution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from underwright.session import map_concurrently, get_shared_folder, tuned
from underwright.sources.tables import Output, materialize


def test_tuned_preserves_and_restores_caller_config(spark):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session = spark.newSession()
    session.conf.unset(limit_key)
    session.conf.set(provider_key, "chosen.by.the.Caller")

    def get_tuned_config(_):
        with tuned(session):
            return session.conf.get(limit_key), session.conf.get(provider_key)

    assert set(map_concurrently(spark, get_tuned_config, range(16))) == {
        ("8000", "chosen.by.the.Caller")
    }
    assert (session.conf.get(limit_key, None), session.conf.get(provider_key)) == (
        None,
        "chosen.by.the.Caller",
    )


def test_intermediate_tables_and_default_outputs_use_shared_folder(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    for location in [
        *materialize(spark.range(3)).inputFiles(),
        Output(spark, None, "job").folder,
    ]:
        assert Path(urlparse(location).path).is_relative_to(shared_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

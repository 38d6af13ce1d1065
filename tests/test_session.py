"""The shared work folder: from the session, beside the warehouse on one machine, or a clear error."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from storepulse.session import shared_dir


def fake_session(conf: dict, master: str, folder: str | None = None):
    """A stand-in for a session with the given settings, since one process holds one real context."""
    context = SimpleNamespace(master=master, folder=folder)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)))


def test_configured_folder_is_used():
    spark = fake_session({"spark.checkpoint.dir": "hdfs://data/ck/"}, "yarn")
    assert shared_dir(spark) == "hdfs://data/ck"
    assert spark.sparkContext.folder == "hdfs://data/ck/"


def test_local_session_works_beside_its_warehouse():
    spark = fake_session({"spark.sql.warehouse.dir": "file:/w"}, "local[4]")
    assert shared_dir(spark) == "file:/w/checkpoints"


def test_cluster_without_folder_fails_clearly():
    for master in ("yarn", "local-cluster[3,2,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(fake_session({"spark.sql.warehouse.dir": "file:/w"}, master))

"""The shared checkpoint folder: taken from the session, required on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from wordloom.session import checkpoint_root


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def _session(master, conf=None, folder=None):
    conf = conf or {}
    return SimpleNamespace(sparkContext=_Context(master, folder), conf=SimpleNamespace(get=lambda k, d=None: conf.get(k, d)))


def test_cluster_session_without_a_checkpoint_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("spark://cluster:7077"))


def test_cluster_session_uses_the_configured_folder():
    s = _session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert checkpoint_root(s) == "hdfs://shared/ckpt"


def test_existing_checkpoint_folder_is_kept():
    assert checkpoint_root(_session("yarn", folder="hdfs://shared/existing-ckpt")) == "hdfs://shared/existing-ckpt"


def test_local_session_gets_a_private_folder():
    s = _session("local[2]")
    root = checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root

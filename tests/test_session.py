"""Where iterative jobs write their steps."""

from __future__ import annotations

import pytest

from surfrank.session import checkpoint_root


class _Context:
    def __init__(self, master, current=None):
        self.master, self.dir = master, current

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_uses_the_configured_folder():
    assert checkpoint_root(_Session("yarn", current="hdfs:///ck/run")) == "hdfs:///ck/run"
    assert checkpoint_root(_Session("yarn", conf={"spark.checkpoint.dir": "/shared/ck"})) == "file:/shared/ck"


def test_local_mode_gets_a_scratch_folder_and_clusters_must_configure_one():
    assert checkpoint_root(_Session("local[4]")).startswith("file:")
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://master:7077"))

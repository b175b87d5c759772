"""Where jobs keep their tables: the session's checkpoint folder, or a folder under its warehouse."""

from __future__ import annotations

import pytest

from cardsentry.sources.workspace import job_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, active=None):
        self.active = active

    def getCheckpointDir(self):
        return self.active

    def setCheckpointDir(self, path):
        self.active = path


class _Session:
    """Stands in for a SparkSession: only the settings the workspace reads."""

    def __init__(self, conf, active=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(active)


def test_configured_folder_wins_and_is_registered():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/chk/", "spark.sql.warehouse.dir": "hdfs:///wh"})
    assert shared_dir(s) == "hdfs:///shared/chk"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///shared/chk/"


def test_active_checkpoint_folder_is_used():
    s = _Session({}, active="s3a://bucket/chk/abc")
    assert shared_dir(s) == "s3a://bucket/chk/abc"


def test_warehouse_folder_when_nothing_is_named():
    s = _Session({"spark.sql.warehouse.dir": "hdfs:///wh/"})
    assert shared_dir(s) == "hdfs:///wh/_cardsentry_checkpoints"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///wh/_cardsentry_checkpoints"


def test_no_folder_at_all_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_Session({}))


def test_each_run_gets_its_own_folder():
    s = _Session({"spark.checkpoint.dir": "hdfs:///chk"})
    a, b = job_dir(s, "x"), job_dir(s, "x")
    assert a != b and a.startswith("hdfs:///chk/cardsentry/x/")

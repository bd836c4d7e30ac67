"""Where jobs put their files."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shoplake.session import shared_dir


def _session(master: str, **conf):
    """Stands in for a session of another cluster."""
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_session("yarn", **{"spark.sql.warehouse.dir": "/w"}))
    assert shared_dir(_session("yarn", **{"spark.checkpoint.dir": "s3a://b/x/"})) == "s3a://b/x"
    assert shared_dir(_session("local[4]", **{"spark.sql.warehouse.dir": "/w"})) == "/w/_shoplake"

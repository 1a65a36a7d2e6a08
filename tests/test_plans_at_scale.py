"""Tests for physical plan properties that only matter at scale."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from tsrisk.errors import InvalidSettingError
from tsrisk.storage import resolve_output_dir, get_shared_dir


def test_output_dir_defaults_to_shared_dir(spark):
    assert resolve_output_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises_error():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))

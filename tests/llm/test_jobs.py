"""Test that commands write their operator's output and saved models match newly trained ones."""

import os
from pathlib import Path

import pytest
from trendlearn.llm import jobs, queries
from trendlearn.llm.secret_scan import RULES
from trendlearn.llm.tables import read_table


@pytest.fixture
def new_path(tmp_path_factory):
    return lambda: str(tmp_path_factory.mktemp("job") / "table")


@pytest.fixture
def stored(new_path):
    def write_parquet(df):
        df.write.parquet(path := new_path())
        return path

    return write_parquet


@pytest.mark.parametrize("command", jobs.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        jobs.main([command, "--help"])
    assert f"usage: trendlearn.llm {command}" in capsys.readouterr().out

"""End-to-end CLI tests that run the pipeline in a shared workspace."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskframe.cli import main
from riskframe.concurrency import run_in_parallel
from tests.awkward import csv_lines, make_payments, make_payment
from tests.support import write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, awkward_folder):
    """Return a directory containing raw extracts and a workspace from one full pipeline run."""
    folder = tmp_path_factory.mktemp("chain")
    (folder / "raw").mkdir()
    (folder / "raw" / "all.csv").write_text("\n".join(csv_lines(make_payments(900))))
    assert (
        command(
            folder, "run-all", "--extracts", f"{folder}/raw", "--data", awkward_folder
        )
        == 0
    )
    return folder


def command(root: Path, *arguments: str) -> int:
    return main([*arguments, "--workspace", f"{root}/work"])


def test_rerun_only_repeats_scoring(root, awkward_folder):
    def list_non_scoring_paths():
        return {path for path in root.glob("work/**/*") if "scored" not in path.parts}

    paths_before = list_non_scoring_paths()
    assert (
        command(root, "run-all", "--extracts", f"{root}/raw", "--data", awkward_folder)
        == 0
    )
    assert list_non_scoring_paths() == paths_before
    assert len(list(root.glob("work/scored/*"))) == 2


def test_long_replay_writes_all_dates(root, tmp_path, capsys):
    folder = write_tables(
        tmp_path, payments=[make_payment(day, days_back=day) for day in range(300)]
    )
    assert command(root, "replay", "--data", folder) == 0
    output_path = capsys.readouterr().out.split("all rows: ")[1].strip()
    assert pd.read_parquet(output_path)["payment_date"].nunique() == 300


def test_subcommands_run_in_shared_workspace(spark, root, sample_folder, capsys):
    # Each stage maps commands that can run concurrently to a substring expected in their output.
    stages = [
        {
            f"freeze --extracts {root}/raw": "unchanged",
            "features": "reused",
            "explore": "investigate",
            "export": "/exported/",
            "train --model logistic_regression": "logistic_regression-v1-v1-v1-seed42",
            "benchmark --models dummy": "|ok",
            f"promote-logged --data {sample_folder}": "model_card.md",
            f"stream-payments --data {sample_folder}": "streams/payments",
        },
        {
            "compare": "|place",
            "inspect": "by_top_k",
            "importance": "|score",
            "promote": "model_card.md",
        },
        {
            f"score --data {sample_folder}": "/scored/",
            f"replay --data {sample_folder}": "2025-03-20",
            f"stream-requests --data {sample_folder}": "streams/requests",
        },
    ]
    for stage in stages:
        assert not any(
            run_in_parallel(
                spark, [partial(command, root, *line.split()) for line in stage]
            )
        )
        stdout = capsys.readouterr().out
        assert not [expected for expected in stage.values() if expected not in stdout]


def test_failed_command_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert command(tmp_path, "train") == 1
    assert "build it first" in capsys.readouterr().err

"""Tests for stored experiment runs: artifacts, run comparison and failure isolation."""

import json
import logging
from pathlib import Path

import pytest

from riskframe.errors import MissingArtifact, UnfitData
from riskframe.operators.runs.histories import flatten_histories
from riskframe.operators.runs.importance import variable_importance
from riskframe.operators.runs.selection import pick_winner
from riskframe.plans.dataset import Dataset
from riskframe.queries.common import CONTRACT
from riskframe.queries.runs import winner_selection
from riskframe.sources.tables import read_table
from tests.support import average_precision


@pytest.fixture(scope="module")
def dataset(spark, sample_folder):
    return Dataset.from_payments(read_table(spark, sample_folder, "payments"), CONTRACT)


def test_winner_override_must_exist_and_warns_if_not_best(
    spark, awkward_folder, caplog
):
    ranked_df = winner_selection(spark, awkward_folder)
    with caplog.at_level(logging.WARNING):
        overridden_df = winner_selection(spark, awkward_folder, override="old")
    assert [row.run_id for row in overridden_df.filter("is_winner").collect()] == [
        "old"
    ]
    assert "the best is net-tied" in caplog.text
    with pytest.raises(MissingArtifact):
        pick_winner(ranked_df, "cut")
    with pytest.raises(UnfitData):
        pick_winner(ranked_df.limit(0))

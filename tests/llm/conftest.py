"""Fixtures for the text operator tests."""

import pytest

from riskframe.llm.vocabulary import read_sentencepiece


@pytest.fixture(scope="session")
def vocabulary():
    return read_sentencepiece()

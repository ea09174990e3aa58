"""Fixtures for the corpus tests."""

import os

import pytest

from snaplens.operators import lookup


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def salted_joins(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force salted joins, simulating tables that are too large to broadcast and have many hot keys."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 20)

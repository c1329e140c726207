"""Folders of test tables under TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest


def data_dir(name: str) -> str:
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"table folder {name} not present")
    return path

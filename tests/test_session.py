"""Staging folders: written once, readable inside the block, gone afterwards."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from epiframe.session import current_table_path, new_table_path, staged


def _folder(rows) -> str:
    return os.path.dirname(urlparse(rows.inputFiles()[0]).path)


def test_staged_rows_are_readable_and_removed(spark):
    with staged(spark.range(100), "session_test") as rows:
        folder = _folder(rows)
        assert rows.count() == 100
    assert not os.path.exists(folder)


def test_staged_folder_is_removed_when_the_block_fails(spark):
    with pytest.raises(RuntimeError):
        with staged(spark.range(10), "session_test") as rows:
            folder = _folder(rows)
            raise RuntimeError("publish failed")
    assert not os.path.exists(folder)


def test_readers_get_the_newest_complete_publication(spark):
    name = f"session_test_{os.urandom(4).hex()}"
    with pytest.raises(FileNotFoundError):
        current_table_path(spark, name)
    for n in (3, 5):
        spark.range(n).write.parquet(new_table_path(spark, name))
    os.makedirs(urlparse(new_table_path(spark, name)).path)  # a publication that never finished
    assert spark.read.parquet(current_table_path(spark, name)).count() == 5


def test_staged_rows_lie_in_files_of_bounded_length(spark):
    """However well the columns compress, a task that reads a few MB of them gets a bounded number of rows."""
    with staged(spark.range(250_000).selectExpr("id % 2 AS x").coalesce(1), "session_test") as rows:
        assert len(rows.inputFiles()) == 3 and rows.count() == 250_000

"""CSV loading, the snapshot table store and the JDBC sink, on files the tests write themselves.

All file contents below are made up for the test.
"""

import os
import tempfile

import pytest

from martwright.sources import fs


def write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="csv-")


def test_publishing_never_overwrites(spark, folder):
    assert fs.write_text_new(spark, f"{folder}/s.json", "first")
    assert not fs.write_text_new(spark, f"{folder}/s.json", "second")
    assert fs.read_text(spark, f"{folder}/s.json") == "first"
    assert [e.name for e in fs.list_dir(spark, folder) if not e.name.endswith(".crc")] == ["s.json"]

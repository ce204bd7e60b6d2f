"""Crash-safe pointers: small JSON records in shared storage.

Writes alternate between two files, always overwriting the older one. If a write is interrupted,
the other file still contains the last complete record. No renames or deletes are required.
"""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import SparkSession

from petalworks.runtime import list_dir, read_text, write_text

_SUFFIXES = (".0.json", ".1.json")


def read_pointer(spark: SparkSession, path: str) -> dict | None:
    """Return the latest committed record, or None if there is none."""
    return _read_latest_record(spark, path)["record"]


def write_pointer(spark: SparkSession, path: str, record: dict | None) -> None:
    """Commit `record` as the pointer's current value. Concurrent writers are not supported."""
    sequence = _read_latest_record(spark, path)["sequence"] + 1
    payload = json.dumps({"sequence": sequence, "record": record})
    write_text(spark, path + _SUFFIXES[sequence % 2], payload)


def list_pointers(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the pointers in `folder`."""
    files = list_dir(spark, folder)
    return [
        file.removesuffix(_SUFFIXES[0]) for file in files if file.endswith(_SUFFIXES[0])
    ]


def _read_latest_record(spark: SparkSession, path: str) -> dict:
    valid_entries = [{"sequence": -1, "record": None}]
    for suffix in _SUFFIXES:
        with suppress(json.JSONDecodeError):
            valid_entries.append(json.loads(read_text(spark, path + suffix)))
    return max(valid_entries, key=lambda entry: entry["sequence"])

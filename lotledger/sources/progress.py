"""Completion markers that let a restarted job reuse finished output folders instead of rewriting them."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import SparkSession

from lotledger.sources.files import Location


def get_or_create_folder(
    spark: SparkSession, root: str, marker_dir: str, write_folder: Callable[[], str]
) -> str:
    """Return the folder recorded under ``marker_dir``, or create one with ``write_folder``.

    All paths are relative to ``root``. A folder is recorded, along with its size, only once it is fully written.
    A folder that has since lost a file, for example to a storage retention policy, is skipped.
    """

    def get_folder_size(folder: str) -> int | None:
        location = Location(spark, f"{root}/{folder}")
        return location.size() if location.exists() else None

    attempt = 0
    while (
        marker_file := Location(spark, f"{root}/{marker_dir}/{attempt}/note.json")
    ).exists():
        marker = json.loads(marker_file.read_text())
        if get_folder_size(marker["folder"]) == marker["bytes"]:
            return marker["folder"]
        attempt += 1
    folder = write_folder()
    with suppress(FileExistsError):
        marker_file.claim(
            json.dumps({"folder": folder, "bytes": get_folder_size(folder)})
        )
    return folder

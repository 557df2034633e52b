"""Atomic publishing of job outputs.

Each run writes to a new numbered directory under the output root, then commits it with a marker
file. Readers use the highest published number, so a rerun replaces all of a job's outputs
atomically, and an incomplete run replaces nothing. Nothing is renamed or deleted, which keeps
the protocol safe on object stores and for readers that are still on an older release.
Only one job at a time may publish to a directory.
"""

import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallymill.sources import files

PUBLISHED_MARKER = "_PUBLISHED"

logger = logging.getLogger(__name__)


def list_releases(spark: SparkSession, root: str) -> dict[int, str]:
    """Return the published release directories under ``root``, keyed by ascending number."""
    release_dirs = map(
        posixpath.dirname, files.glob(spark, f"{root}/[0-9]*-*/{PUBLISHED_MARKER}")
    )
    return {_number(release_dir): release_dir for release_dir in release_dirs}


def iter_releases_newest_first(
    spark: SparkSession, root: str
) -> Iterator[tuple[int, str]]:
    """Yield the items of ``list_releases`` in reverse order, checking each marker lazily."""
    last_number = None
    for release_dir in files.glob_reversed(spark, f"{root}/[0-9]*-*"):
        if _number(release_dir) != last_number and files.exists(
            spark, f"{release_dir}/{PUBLISHED_MARKER}"
        ):
            last_number = _number(release_dir)
            yield last_number, release_dir


def get_latest_release_path(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest published release under ``root``."""
    for _, release_dir in iter_releases_newest_first(spark, root):
        return release_dir
    raise FileNotFoundError(f"Nothing has been published in {root}")


@contextmanager
def publishing(
    spark: SparkSession, root: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new release directory and publish it if the block exits without an error.

    The release uses the next available number unless one is given, such as a streaming batch ID.
    Readers see only the latest release for each number, so retrying a batch creates no duplicates.
    """
    if number is None:
        number = next(
            (latest + 1 for latest, _ in iter_releases_newest_first(spark, root)), 0
        )
    release_dir = f"{root}/{number:010d}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    yield release_dir
    files.write_bytes(spark, f"{release_dir}/{PUBLISHED_MARKER}", b"")
    logger.info("Published %s", release_dir)


def _number(release_dir: str) -> int:
    return int(posixpath.basename(release_dir).split("-")[0])

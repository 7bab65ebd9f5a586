"""Atomic commits, even on file systems without atomic directory renames.

Data is never overwritten. Each write goes to a new numbered directory and becomes visible only once
its commit marker exists, so a failure at any point leaves the previous state intact and readable.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from legwork.folders import HadoopDirectory

FINISHED_MARKER = "_FINISHED"
FULL, CHANGE = "full", "change"
_VERSION_NAME = re.compile(r"v(?P<number>\d+)-(?P<kind>[a-z]+)-[0-9a-f]{8}")


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. ``kind`` is ``FULL`` for a full snapshot and ``CHANGE`` for an incremental write."""

    number: int
    kind: str
    path: str


class VersionedFolder(HadoopDirectory):
    """A directory of numbered versions. Supports one writer at a time and any number of readers."""

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        dir_names = (
            marker.split("/")[0] for marker in self.names(f"v*/{FINISHED_MARKER}")
        )
        matches = filter(None, map(_VERSION_NAME.fullmatch, dir_names))
        return sorted(
            Version(int(match["number"]), match["kind"], f"{self.path}/{match[0]}")
            for match in matches
        )

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.versions()), default=-1)

    def commit(
        self,
        write_fn: Callable[[str], None],
        kind: str = FULL,
        version: int | None = None,
    ) -> None:
        """Write a new directory with ``write_fn``, then mark it committed. ``version`` defaults to the next number."""
        version = self.latest_number() + 1 if version is None else version
        dir_name = f"v{version:06d}-{kind}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.path}/{dir_name}")
        self.touch(f"{dir_name}/{FINISHED_MARKER}")

"""Version directories and commit history for stored tables.

Spark cannot overwrite a directory it is reading, so each write goes to a new one and is committed
once Spark writes its ``_SUCCESS`` marker. The directory name encodes all version metadata::

    fact_orders/
        00000001-full-in512-3f9c21aa07d5/     all rows, in 512 buckets
        00000002-changes-at7-90b1d4e25c68/    a delta of new and changed rows, up to position 7
        00000003-unchanged-at8-5be07c1d92f4/  an empty commit that advances to position 8

The random suffix prevents collisions with earlier failed write attempts.
"""

import re
import uuid
from dataclasses import dataclass

from orderhouse.folders import Folder

SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(
    r"(\d+)-(empty|adopted|full|compacted|changes|unchanged)(?:-at(-?\d+))?(?:-in(\d+))?-[0-9a-f]+"
)
_DELTA_KINDS = ("changes", "unchanged")


@dataclass(frozen=True)
class Version:
    """A version directory. All kinds except ``changes`` and ``unchanged`` are base versions."""

    name: str
    number: int
    kind: str
    position: int | None = None
    buckets: int | None = None


_INITIAL_VERSION = Version("", 0, "empty")


def parse_versions(names: list[str]) -> list[Version]:
    """Parse directory names into versions, skipping names that do not match the pattern."""
    return [
        Version(
            match[0],
            int(match[1]),
            match[2],
            *(n and int(n) for n in match.group(3, 4)),
        )
        for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
        if match
    ]


class VersionHistory:
    """A table's committed versions at the time its directory was listed."""

    def __init__(self, folder: Folder):
        self._path = folder.path
        self._versions = [
            _INITIAL_VERSION,
            *parse_versions(folder.folder_names(holding=SUCCESS_MARKER)),
        ]

    @property
    def latest(self) -> Version:
        return self._versions[-1]

    def add(self, version: Version) -> None:
        """Record a committed version to avoid listing the directory again."""
        self._versions.append(version)

    def content(self, number: int | None = None) -> tuple[Version, list[Version]]:
        """Return the base version and subsequent deltas that make up version ``number``."""
        number = self.latest.number if number is None else number
        if any(
            v.number == number + 1 and v.kind == "compacted" for v in self._versions
        ):
            return self.content(number + 1)
        visible = [version for version in self._versions if version.number <= number]
        base = next(
            version for version in reversed(visible) if version.kind not in _DELTA_KINDS
        )
        deltas = [version for version in visible if version.number > base.number]
        if base.number + len(deltas) != number:
            raise FileNotFoundError(f"Version {number} of {self._path} is incomplete")
        return base, [version for version in deltas if version.kind == "changes"]

    def deltas_after(self, number: int) -> list[Version] | None:
        """Return deltas after ``number``, or None if any are missing or the table was replaced."""
        newer_versions = [
            version for version in self._versions if version.number > number
        ]
        if len(newer_versions) != self.latest.number - number:
            return None
        if any(version.kind in ("adopted", "full") for version in newer_versions):
            return None
        return [version for version in newer_versions if version.kind == "changes"]

    def next(
        self, kind: str, position: int | None = None, buckets: int | None = None
    ) -> Version:
        """Build the next version with a unique directory name."""
        number = self.latest.number + 1
        tags = "".join(
            f"-{k}{n}" for k, n in (("at", position), ("in", buckets)) if n is not None
        )
        name = f"{number:08d}-{kind}{tags}-{uuid.uuid4().hex[:12]}"
        return Version(name, number, kind, position, buckets)


def obsolete_paths(table_dir: Folder) -> list[str]:
    """Return the version paths, committed or not, superseded by the latest base version."""
    base, _ = VersionHistory(table_dir).content()
    all_versions = parse_versions(table_dir.folder_names())
    return [
        f"{table_dir.path}/{v.name}" for v in all_versions if v.number < base.number
    ]

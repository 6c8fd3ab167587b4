"""Versioned outputs at fixed paths, replaced only once the new version is fully written.

A *publication* is a set of entries (files or directories) under one root. A new version is staged
in its own version directory and committed by writing its manifest. Only then are its entries moved
to their fixed paths, and the directories they replace moved back to their own version directories:

    <root>/pre_extract/file_year=2011                         the current entry
    <root>/_editions/pre_extract/000002.json                  the manifest of the current version
    <root>/_editions/pre_extract/000001/pre_extract/...       the archived previous version

A failure before the commit changes nothing. After it, the next writer completes the moves, and
`locate` resolves every entry in the meantime. Nothing is deleted. Only one writer may run at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from bondsieve.storage.files import Folder

VERSIONS_DIR = "_editions"

_MANIFEST_SUFFIX = ".json"


@dataclass(frozen=True)
class PublicationVersion:
    """Writer metadata (`facts`), plus each entry's version directory (`shelves`) and file count.

    `retired` holds the version directories of the entries that this version replaces or removes.
    """

    facts: dict[str, Any] = field(default_factory=dict)
    shelves: dict[str, str] = field(default_factory=dict)
    files: dict[str, int] = field(default_factory=dict)
    retired: dict[str, str] = field(default_factory=dict)


class Publication:
    """The current state of publication `name` under `root`. Writers open it with `resumed`."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self._spark = spark
        self._root = Folder(spark, root)
        self._home = f"{VERSIONS_DIR}/{name}"
        entries = self._root.entries(self._home)
        self._manifests = [
            entry for entry in entries if entry.endswith(_MANIFEST_SUFFIX)
        ]
        self._number = 1 + max(
            (int(entry.removesuffix(_MANIFEST_SUFFIX)) for entry in entries), default=0
        )
        self.current = next(self.editions(), PublicationVersion())

    @classmethod
    def resumed(cls, spark: SparkSession, root: str, name: str) -> Publication:
        """Open the publication and complete any moves left pending by a previous writer."""
        publication = cls(spark, root, name)
        publication._settle()
        return publication

    @property
    def draft(self) -> Folder:
        """The staging directory for the next version's entries."""
        return Folder(self._spark, self._root.path_of(self._next_shelf))

    def editions(self) -> Iterator[PublicationVersion]:
        """Yield all versions, newest first."""
        for manifest in reversed(self._manifests):
            yield PublicationVersion(**self._root.read_json(f"{self._home}/{manifest}"))

    def locate(self, entry: str) -> str:
        """Return a current entry's fixed path, or its staging path if the move is still pending."""
        return self._root.path_of(self._place(self.current, entry))

    def damaged(self, version: PublicationVersion) -> list[str]:
        """List the entries of a version that are missing or whose file count has changed."""
        paths = {entry: self._place(version, entry) for entry in version.shelves}
        return [
            entry
            for entry, path in paths.items()
            if not self._root.exists(path)
            or self._root.file_count(path) != version.files[entry]
        ]

    def require_own(self, entries: Iterable[str]) -> None:
        """Raise if an entry's fixed path holds data that this publication does not manage."""
        for entry in entries:
            if entry not in self.current.shelves and self._root.exists(entry):
                raise FileExistsError(
                    f"{self._root.path_of(entry)} is no earlier output of this job, and stays;"
                    " move it away or choose another output folder"
                )

    def publish(
        self,
        metadata: dict[str, Any],
        entries: Iterable[str],
        removed: Iterable[str] = (),
    ) -> None:
        """Publish the staged `entries`, unpublish the `removed` ones and keep all others."""
        retained = self.current.shelves.keys() - set(removed)
        version_dirs = {entry: self.current.shelves[entry] for entry in retained}
        file_counts = {entry: self.current.files[entry] for entry in retained}
        for entry in entries:
            version_dirs[entry] = self._next_shelf
            file_counts[entry] = self._root.file_count(f"{self._next_shelf}/{entry}")
        self._commit(PublicationVersion(metadata, version_dirs, file_counts))

    def restore(self, version: PublicationVersion) -> None:
        """Roll back to an earlier version, whose entries must all be intact directories."""
        if version != self.current:
            self._commit(version)

    @property
    def _next_shelf(self) -> str:
        return f"{self._home}/{self._number:06d}"

    def _place(self, version: PublicationVersion, entry: str) -> str:
        versioned_path = f"{version.shelves[entry]}/{entry}"
        is_current = self.current.shelves.get(entry) == version.shelves[entry]
        return (
            entry
            if is_current and not self._root.exists(versioned_path)
            else versioned_path
        )

    def _commit(self, version: PublicationVersion) -> None:
        self.require_own(version.shelves)
        retired = dict(self.current.shelves.items() - version.shelves.items())
        version = replace(version, retired=retired)
        self._root.write_json(self._next_shelf + _MANIFEST_SUFFIX, asdict(version))
        self._manifests.append(f"{self._number:06d}{_MANIFEST_SUFFIX}")
        self.current, self._number = version, self._number + 1
        self._settle()

    def _settle(self) -> None:
        """Apply the current version's moves. Idempotent: completed moves are skipped."""
        root, version = self._root, self.current
        for entry, version_dir in sorted(version.shelves.items()):
            if not root.exists(staged_path := f"{version_dir}/{entry}"):
                continue
            if root.is_file(staged_path):
                root.move_over(staged_path, entry)
                continue
            if entry in version.retired and root.exists(entry):
                root.move(entry, f"{version.retired[entry]}/{entry}")
            root.move(staged_path, entry)
        for entry in sorted(version.retired.keys() - version.shelves.keys()):
            archive_path = f"{version.retired[entry]}/{entry}"
            if root.exists(entry) and not root.exists(archive_path):
                root.move(entry, archive_path)

"""Tests for publishing output directories and single CSV files to fixed paths."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from bondsieve.storage.publishing import Publication
from tests.builders import (
    write_delivery_files,
    enhanced_post_reports,
    post_reports,
    pre_reports,
    table,
    values,
)
from tests.support import stopping_at_move

OLD_FILES = {
    "kept/part": "old",
    "replaced/part": "old",
    "withdrawn/part": "old",
    "file.csv": "old",
}
NEW = {"replaced/other": "new", "added/part": "new", "file.csv": "new"}


def publish(spark, root: Path, files: dict[str, str], removed_entries=()) -> None:
    publication = Publication.resumed(spark, str(root), "all")
    write_delivery_files(Path(publication.draft.path), files)
    publication.publish({}, {name.split("/")[0] for name in files}, removed_entries)


def read_file_contents(*paths: Path) -> dict[str, str]:
    return {
        str(file.relative_to(path.parent)): file.read_text()
        for path in paths
        for file in (path, *path.glob("*"))
        if file.is_file()
    }


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize("stop", range(6))
def test_interrupted_publish_leaves_consistent_version_and_next_run_recovers(
    spark, tmp_path, stop
):
    publish(spark, tmp_path, OLD_FILES)
    with stopping_at_move(stop):
        publish(spark, tmp_path, NEW, ["withdrawn"])
    expected = {"kept/part": "old", **NEW} if stop else OLD_FILES
    reader = Publication(spark, str(tmp_path), "all")
    assert (
        read_file_contents(
            *(Path(reader.locate(entry)) for entry in reader.current.shelves)
        )
        == expected
    )
    assert (tmp_path / "file.csv").read_text() in ("old", "new")

    Publication.resumed(spark, str(tmp_path), "all")
    assert read_file_contents(*tmp_path.glob("[!_.]*")) == expected
    archived = read_file_contents(*tmp_path.glob("_editions/all/000001/*"))
    assert archived == (
        {"replaced/part": "old", "withdrawn/part": "old"} if stop else {}
    )


def test_publish_does_not_overwrite_unmanaged_files(spark, tmp_path):
    write_delivery_files(tmp_path, {"file.csv": "someone's"})
    with pytest.raises(FileExistsError, match="file.csv"):
        publish(spark, tmp_path, OLD_FILES)
    assert read_file_contents(*tmp_path.glob("[!_.]*")) == {"file.csv": "someone's"}

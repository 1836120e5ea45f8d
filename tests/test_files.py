"""Tests for listing, concatenating and publishing files."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from crowdlens.files import Location, NewLocation


@pytest.mark.parametrize("plain_rename_overwrites", [True, False])
def test_publish_overwrites_existing_file(spark, tmp_path, plain_rename_overwrites):
    (tmp_path / "part").write_text("body")
    (tmp_path / "final").write_text("old")
    staged = NewLocation(spark, f"{tmp_path}/staged")
    staged.concatenate(b"head ", [Location(spark, f"{tmp_path}/part")])
    if not plain_rename_overwrites:
        real_fs = staged._unchecked_system()
        mock_fs = Mock(
            rename=lambda *_: False, getUri=real_fs.getUri, getConf=real_fs.getConf
        )
        staged._unchecked_system = lambda: mock_fs
    staged.publish_as(Location(spark, f"{tmp_path}/final"))
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "part": "body",
        "final": "head body",
    }


@pytest.mark.parametrize("store_joins", [True, False])
def test_concatenate_uses_native_concat_when_supported(spark, tmp_path, store_joins):
    for name, content in (("a", "one "), ("empty", ""), ("b", "two")):
        (tmp_path / name).write_text(content)
    target = NewLocation(spark, f"{tmp_path}/joined")
    real_fs = target._unchecked_system()
    target._system = Mock(
        create=real_fs.create, hasPathCapability=lambda *_: store_joins
    )
    target.concatenate(
        b"head ", [Location(spark, f"{tmp_path}/{n}") for n in ("a", "empty", "b")]
    )
    calls = target._system.concat.mock_calls
    concat_sources = [[path.getName() for path in call.args[1]] for call in calls]
    expected = ([["a", "b"]], "head ") if store_joins else ([], "head one two")
    assert (concat_sources, Path(target.path).read_text()) == expected


def test_directory_listing_handles_special_characters(spark, tmp_path):
    assert (
        Location(spark, str(tmp_path)).names()
        == Location(spark, f"{tmp_path}/no").names()
        == []
    )
    names = ["_count-12", "a b, c", "é=%20"]
    for name in names:
        (tmp_path / name).touch()
    directory = Location(spark, str(tmp_path))
    assert (sorted(directory.names()), directory.number_after("_count-")) == (names, 12)

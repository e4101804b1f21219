"""Tests for intermediate table locations, cleanup and exclusive file creation."""

import errno
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from lockstep.workspace import Folder, scratch_scope, shared_root, stage


def make_fake_session(master, **conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_root_must_be_configured_on_cluster():
    assert (
        shared_root(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            shared_root(make_fake_session(master))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(stage(outer_df).inputFiles()[0].removeprefix("file://"))
        assert scoped_file.is_relative_to(shared_root(spark).removeprefix("file:"))
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_folder_resolves_relative_path_to_absolute_uri(spark):
    assert Folder(spark, "replicas/live/").path.startswith("file:/")


def test_create_does_not_overwrite_concurrently_created_file(
    spark, folder, monkeypatch
):
    original_link = os.link

    def link_after_concurrent_write(temp_path, target_path):
        Path(target_path).write_text("theirs")
        original_link(temp_path, target_path)

    monkeypatch.setattr(os, "link", link_after_concurrent_write)
    shared_folder = Folder(spark, f"{folder}/with a space")
    assert not shared_folder.create("version", "ours")
    assert (shared_folder.names(), shared_folder.read_text("version")) == (
        ["version"],
        "theirs",
    )


@pytest.mark.parametrize("has_links", [True, False])
def test_create_rejects_existing_name_and_leaves_no_temp_file(
    spark, folder, monkeypatch, has_links
):
    def raise_not_supported(*_):
        raise OSError(errno.ENOTSUP, "no hard links")

    if not has_links:
        monkeypatch.setattr(os, "link", raise_not_supported)
    shared_folder = Folder(spark, folder)
    assert [
        shared_folder.create("version", content) for content in ("first", "second")
    ] == [True, False]
    assert (shared_folder.names(), shared_folder.read_text("version")) == (
        ["version"],
        "first",
    )

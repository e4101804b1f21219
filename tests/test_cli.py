"""Tests for the CLI commands, run in the test Spark session."""

import json
from dataclasses import asdict

import pytest

from lockstep.cli import main
from lockstep.model import MIN_KEY
from lockstep.queries.warehouse import ACCOUNTS
from tests.builders import (
    JOB,
    SOURCE,
    make_accounts,
    cells,
    insert,
    make_manifest,
    messages,
    collect_owners,
    relation,
    replica,
    scans,
    transaction,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        exit_code = main(
            [
                command,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    return run_command


def marker_row(kind, attempt=JOB.attempt):
    return insert(
        0,
        relation_id=2,
        new_cells=cells(
            f"{attempt}:{kind}", JOB.job_id, attempt, kind, MIN_KEY, 1, None
        ),
    )


def test_captures_loads_and_verifies_table(spark, tmp_path, run):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return tmp_path / name

    rows = [
        marker_row("barrier"),
        marker_row("low"),
        insert(2),
        marker_row("high"),
        marker_row("barrier", "validation"),
    ]
    stream = [relation(), relation(2, "sync_marker")]
    for index, row in enumerate(rows):
        stream += transaction(f"0/{index}", row)
    (tmp_path / "table.json").write_text(json.dumps(asdict(ACCOUNTS)))
    source_options = {"table": tmp_path / "table.json", "system_id": SOURCE.system_id}
    folders = {"replica": tmp_path / "replica", "log": tmp_path / "log"}
    manifest_path = write_parquet("manifest", make_manifest(spark, [(MIN_KEY, 1)]))
    scans_path = write_parquet(
        "scans", scans(spark, {(MIN_KEY, 1): {1: "x"}}).select("*", "row.*")
    )
    before_path = write_parquet("before", make_accounts(spark, {1: "x"}))
    after_path = write_parquet("after", make_accounts(spark, {1: "x", 2: "x"}))

    assert (
        run(
            "capture",
            **source_options,
            messages=write_parquet("messages", messages(spark, stream)),
            log=folders["log"],
        )[0]
        == 0
    )
    assert (
        run(
            "plan",
            **source_options,
            job_id=JOB.job_id,
            source=before_path,
            replica=folders["replica"],
        )[1]["upper_bound"]
        == 1
    )
    assert (
        run("load", **folders, manifest=manifest_path, scans=scans_path)[1][
            "next_offset"
        ]
        == 5
    )
    stream_options = {
        **folders,
        "replica": tmp_path / "streamed",
        "checkpoint": tmp_path / "loading",
    }
    run(
        "plan",
        **source_options,
        job_id=JOB.job_id,
        source=before_path,
        replica=stream_options["replica"],
    )
    assert (
        run("stream-load", **stream_options, manifest=manifest_path, scans=scans_path)[
            1
        ]["completed_through"]
        == 1
    )
    assert run("verify", **folders, frozen=after_path)[1]["status"] == "equal"
    assert (
        run("follow", **folders, checkpoint=tmp_path / "progress")[1]["next_offset"]
        == 5
    )
    assert run("gate", replicas=folders["replica"], offset=9)[1]["jobs"][0]["gate"] == 9
    assert run("gate", replicas=folders["replica"], offset=4)[0] == 2
    assert run("clear-gate", replicas=folders["replica"])[1]["jobs"][0]["gate"] is None
    assert run("fold", replica=folders["replica"])[0] == 0
    assert run(
        "trim",
        log=folders["log"],
        replicas=folders["replica"],
        output=tmp_path / "trimmed",
    )[1] == {"cut": 4}
    assert (
        run(
            "resume",
            **folders | {"log": tmp_path / "trimmed"},
            system_id=SOURCE.system_id,
            scans=scans_path,
        )[0]
        == 0
    )
    same_replica_options = {
        "serving": folders["replica"],
        "candidate": folders["replica"],
        "log": folders["log"],
    }
    for command in ("promote", "cut-over"):
        assert (
            run(
                command,
                **same_replica_options,
                at_validation=after_path,
                at_promotion=after_path,
            )[1]["outcome"]
            == "not_ready"
        )
    assert run("expire", log=folders["log"], replicas=folders["replica"])[1] == {
        "cut": 4,
        "unused": [],
    }
    assert (
        run("validate", **same_replica_options, frozen=after_path)[1]["refused"]
        == "NotReady"
    )
    assert (
        run("swap", **same_replica_options, frozen=after_path)[1]["refused"]
        == "NoProof"
    )
    exit_code, report = run(
        "compare", source=before_path, copy=folders["replica"], key="id"
    )
    assert (exit_code, report["first_id"], report["first_kind"]) == (1, 2, "extra")


def test_copies_and_exports_static_table(spark, folder, run):
    make_accounts(spark, {1: "a", 5: "b"}).write.parquet(f"{folder}/source")
    assert run("status", replica=f"{folder}/copy") == (
        2,
        {"refused": "NotReady", "reason": f"{folder}/copy holds no replica"},
    )
    assert (
        run(
            "copy",
            job_id="nightly-1",
            source=f"{folder}/source",
            key="id",
            replica=f"{folder}/copy",
        )[0]
        == 0
    )
    assert run("export", replica=f"{folder}/copy", output=f"{folder}/plain")[0] == 0
    assert collect_owners(spark.read.parquet(f"{folder}/plain")) == {1: "a", 5: "b"}


def test_patched_table_matches_source_in_aligned_comparison(spark, folder, run):
    for name, rows in {
        "old": {1: "a", 5: "b"},
        "new": {1: "a", 5: "c"},
        "upserts": {5: "c"},
    }.items():
        make_accounts(spark, rows).write.parquet(f"{folder}/{name}")
    assert (
        run(
            "store", source=f"{folder}/old", key="id", table=f"{folder}/table", ranges=2
        )[1]["ranges"]
        == 2
    )
    assert (
        run("patch", table=f"{folder}/table", upserts=f"{folder}/upserts")[1][
            "rewritten_ranges"
        ]
        == 1
    )
    for name in ("new", "table"):
        assert (
            run(
                "align",
                source=f"{folder}/{name}",
                key="id",
                output=f"{folder}/aligned-{name}",
                buckets=2,
            )[0]
            == 0
        )
    exit_code, report = run(
        "compare-aligned",
        source=f"{folder}/aligned-new",
        copy=f"{folder}/aligned-table",
    )
    assert (exit_code, report["equal_count"]) == (0, 2)


def test_splits_oversized_range(spark, folder, run):
    make_accounts(spark, dict.fromkeys(range(5), "a")).write.parquet(f"{folder}/rows")
    run("store", source=f"{folder}/rows", key="id", table=f"{folder}/table", ranges=1)
    assert run("split", table=f"{folder}/table") == (
        0,
        {"version": 1, "split_ranges": 0, "ranges": 1},
    )
    assert run("split", table=f"{folder}/table", range_rows=2) == (
        0,
        {"version": 2, "split_ranges": 1, "ranges": 3},
    )


def test_relay_captures_and_applies_messages(spark, tmp_path, run):
    paths = {
        name: tmp_path / name
        for name in (
            "table",
            "messages",
            "initial_rows",
            "log",
            "replica",
            "checkpoint",
        )
    }
    paths["table"].write_text(json.dumps(asdict(ACCOUNTS)))
    messages(spark, [relation(), *transaction("0/1", insert(2))]).write.parquet(
        str(paths["messages"])
    )
    make_accounts(spark, {1: "x"}).write.parquet(str(paths["initial_rows"]))
    exit_code, report = run("relay", system_id=SOURCE.system_id, **paths)
    assert (exit_code, report["totals"], report["capture"]["end_offset"]) == (
        0,
        {"applied": 1, "records": 1},
        1,
    )


def test_rejects_inactive_job_and_missing_input(spark, folder, run):
    replica(spark, folder).with_job(active=False).publish()
    assert run("follow", replica=folder, log="unread", checkpoint="unused") == (
        2,
        {"refused": "Inactive", "reason": "job copy is inactive"},
    )
    assert run("compare", source=f"{folder}/nowhere", copy=folder, key="id")[0] == 2


def test_runs_builtin_query_by_name(folder, data_dir, run):
    assert (
        run(
            "query",
            name="verification.verify_replica",
            data_dir=data_dir,
            output=f"{folder}/out",
        )[1]["rows"]
        == 1
    )
    assert (
        run(
            "query", name="reports.unknown", data_dir=data_dir, output=f"{folder}/none"
        )[0]
        == 2
    )


def test_compare_rejects_copy_with_duplicate_rows(spark, folder, run):
    accounts_df = make_accounts(spark, {1: "a"})
    accounts_df.write.parquet(f"{folder}/source")
    accounts_df.union(accounts_df).write.parquet(f"{folder}/copy")
    assert (
        run("compare", source=f"{folder}/source", copy=f"{folder}/copy", key="id")[1][
            "refused"
        ]
        == "KeyViolation"
    )

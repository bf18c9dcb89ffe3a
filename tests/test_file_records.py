"""File-grain jobs and the run summary on one small history, with every expected row worked out by hand."""

import json

import pytest
from helpers import oid, person, table
from pyspark.sql import functions as F

from commitflow import jobs
from commitflow.functions.columns import packed_oid, unpacked_oid
from commitflow.operators import trees

MESSAGES = {"a": "Start", "b": "feat(core): add main\n\nIt prints x.\n", "c": "chore: run the build again", "d": "docs: move the notes"}
SECOND = 1_700_000_000  # 2023-11-14T22:13:20Z
TIMES = {"a": "2023-11-14T23:13:20+01:00", "b": "2023-11-14T23:13:21+01:00", "c": "2023-11-14T23:13:22+01:00", "d": "2023-11-14T23:13:23+01:00"}
CONTENT = {"r1": b"one\ntwo\n", "r2": b"one\nthree\nfour", "logo": b"\x89PNG\x00\x01", "main": b"print('x')\n", "notes": b"y\n" * 50_001}
# (status, additions, deletions) of every changed file; ``logo.png`` is binary.
CHANGES = {
    ("a", "README"): ("added", 2, 0),
    ("a", "logo.png"): ("added", None, None),
    ("b", "README"): ("modified", 2, 1),
    ("b", "src/main.py"): ("added", 1, 0),
    ("d", "README"): ("deleted", 0, 3),
    ("d", "notes.txt"): ("added", 50_001, 0),
}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Commits a to d in a line, of which c changes nothing; a second repository is empty."""
    folder = tmp_path_factory.mktemp("history")
    trees = {
        "t1": [("README", "blob", "r1"), ("logo.png", "blob", "logo")],
        "t2": [("README", "blob", "r2"), ("logo.png", "blob", "logo"), ("src", "tree", "t3")],
        "t3": [("main.py", "blob", "main")],
        "t4": [("logo.png", "blob", "logo"), ("notes.txt", "blob", "notes"), ("src", "tree", "t3")],
    }
    commits = []
    for n, (name, tree, parents) in enumerate([("a", "t1", ""), ("b", "t2", "a"), ("c", "t2", "b"), ("d", "t4", "c")]):
        who = person(SECOND + n, 60)
        commits.append((1, oid(name), oid(tree), MESSAGES[name], who, who, [oid(p) for p in parents]))
    rows = {
        "repos": [(1, "/r/one", None, None), (2, "/r/two", None, None)],
        "refs": [(1, "refs/heads/main", oid("d")), (1, "refs/heads/dev", oid("b"))],
        "tags": [],
        "commits": commits,
        "tree_entries": [(1, oid(t), name, kind, oid(of)) for t, entries in trees.items() for name, kind, of in entries],
        "blobs": [(1, oid(name), len(data), bytearray(data)) for name, data in CONTENT.items()],
        "requests": [(1, 0, "dev"), (1, 1, "main"), (1, 2, "main"), (1, 3, "gone")],
        "repo_labels": [(1, None, "https://example.com/one")],
        "checkpoints": [(1, ref, "branch", oid("b"), "2024-01-01T00:00:00Z", 2, "2024-01-01T00:00:00Z", "/r/one") for ref in ("dev", "main")],
    }
    for name, given in rows.items():
        table(spark, name, given).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def found(frame) -> dict:
    """Rows by commit and path."""
    rows = [r.asDict(recursive=True) for r in frame.collect()]
    names = {oid(n): n for n in MESSAGES}
    assert {r.pop("repo_id") for r in rows} == {1}
    by_key = {(names[r.pop("oid")], r.pop("path")): r for r in rows}
    assert len(by_key) == len(rows)
    return by_key


def change(key) -> dict:
    return dict(zip(("status", "additions", "deletions"), CHANGES[key], strict=True))


def test_file_records_carry_their_commit(spark, history):
    bodies = {"a": "", "b": "It prints x.", "d": ""}
    who = {"author_name": "Ann", "author_email": "ann@example.com", "repo_name": "one", "repo_url": "https://example.com/one"}
    assert found(jobs.file_records(spark, history)) == {
        (c, path): change((c, path))
        | who
        | {"subject": MESSAGES[c].split("\n")[0], "body": bodies[c], "author_ts": TIMES[c], "committer_ts": TIMES[c]}
        | {"parents": {"a": [], "b": [oid("a")], "d": [oid("c")]}[c]}
        for c, path in CHANGES
    }


def extracted(key, ref_order) -> dict:
    c = key[0]
    return change(key) | {"ref_order": ref_order, "subject": MESSAGES[c].split("\n")[0], "committer_ts": TIMES[c], "repo_name": "one"}


def test_snapshot_holds_each_change_once_under_its_first_request(spark, history):
    expected = {key: extracted(key, 1 if key[0] == "d" else 0) for key in CHANGES}
    assert found(jobs.snapshot_extract_files(spark, history)) == expected


def test_incremental_run_holds_the_changes_after_the_checkpoint(spark, history):
    rows = found(jobs.incremental_extract_files(spark, history, missing_state="snapshot"))
    assert rows == {key: extracted(key, 1) for key in CHANGES if key[0] == "d"}


def test_run_summary_counts_what_the_export_holds(spark, history):
    def line(c, body, parents) -> int:
        who = {"name": "Ann", "email": "ann@example.com", "timestamp": TIMES[c]}
        record = {"oid": oid(c), "subject": MESSAGES[c].split("\n")[0], "body": body, "author": who, "committer": who, "parents": parents}
        record["repository"] = {"name": "one", "url": "https://example.com/one"}
        return len(json.dumps(record, separators=(",", ":"))) + 1

    size = 2 * (line("a", "", []) + line("b", "It prints x.", [oid("a")]) + line("d", "", [oid("c")]))
    rows = {r.repo_id: r[1:] for r in jobs.run_summary(spark, history).collect()}
    # Skipped: the binary logo, and the notes, which are larger than 100,000 bytes.
    assert rows == {1: (3, 4, 6, 6, 2, size), 2: (0, 0, 0, 0, 0, 0)}


def test_enriched_files_repeat_the_fields_of_their_commit(spark, history):
    headers = {"a": (None, None, None), "b": ("feat", "core", "add main"), "d": ("docs", None, "move the notes")}
    fields = {"cf_branch": "develop", "cf_run_id": 1234, "cf_is_backfill": False}
    assert found(jobs.enriched_file_extract(spark, history)) == {
        key: change(key) | dict(zip(("cc_type", "cc_scope", "cc_subject"), headers[key[0]], strict=True)) | fields for key in CHANGES
    }


def test_each_enricher_fills_its_own_namespace(spark, history):
    rows = {r.subject: r.extensions.asDict() for r in jobs.namespaced_enrichment(spark, history).collect()}
    assert set(rows) == {m.split("\n")[0] for m in MESSAGES.values()}
    conventional = {s: e["conventional-commits"] for s, e in rows.items()}
    assert {s: (c.type, c.scope, c.subject) for s, c in conventional.items()} == {
        "Start": (None, None, None),
        "feat(core): add main": ("feat", "core", "add main"),
        "chore: run the build again": ("chore", None, "run the build again"),
        "docs: move the notes": ("docs", None, "move the notes"),
    }
    assert {tuple(e["custom-field"]) for e in rows.values()} == {("develop", 1234)}


def test_the_tree_index_holds_each_tree_once(spark):
    rows = [(1, oid("t"), "a b", "blob", oid("x")), (1, oid("t"), "c", "tree", oid("u")), (1, oid("u"), "d", "blob", oid("y")), (2, oid("t"), "e", "commit", oid("z"))]
    entries = table(spark, "tree_entries", rows * 2)
    assert {(r.repo_id, r.tree_oid): len(r.entries) for r in trees.tree_index(entries).collect()} == {(1, oid("t")): 2, (1, oid("u")): 1, (2, oid("t")): 1}
    roots = spark.createDataFrame([(1, oid("t")), (2, oid("t"))], "repo_id long, tree string")
    found = trees.flatten_trees(roots, entries).collect()
    assert sorted((r.path, r.kind, r.oid) for r in found) == [("a b", "blob", oid("x")), ("c/d", "blob", oid("y")), ("e", "commit", oid("z"))]


def test_entries_hold_their_ids_as_bytes(spark):
    entries = table(spark, "tree_entries", [(1, oid("t"), "näme", "blob", oid("x")), (1, oid("u"), "", "commit", "short")])
    sizes = trees.tree_index(entries).select("tree_oid", F.octet_length(F.col("entries")[0])).collect()
    assert dict(map(tuple, sizes)) == {oid("t"): len("näme".encode()) + len("blob") + 2 + 20, oid("u"): len("commit") + 2 + 21 + len("short")}
    ids = [oid("x"), "AB" * 20, "short", "", "0" * 40, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string")
    assert [r[0] for r in rows.select(unpacked_oid(packed_oid("id"))).collect()] == ids

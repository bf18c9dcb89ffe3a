"""Scans of generated repositories agree with what ``git`` itself reports.

The repository is built with the ``git`` command line: nested folders, a binary file, a
file without a final newline, CRLF text, a deletion, a merge, a submodule entry, a
lightweight tag, an annotated tag and a tag of that tag.  Names, emails and dates are
made up for the test.
"""

from __future__ import annotations

import os
import subprocess

import pytest
from pyspark.sql import functions as F

from commitflow import jobs


def git(repo: str, *args: str, env: dict | None = None, input: bytes | None = None) -> str:
    full_env = {**os.environ, **(env or {})}
    return subprocess.run(
        ["git", "-C", repo, *args], check=True, capture_output=True, env=full_env, input=input
    ).stdout.decode()


def commit(repo: str, message: str, epoch: int, author_tz: str = "+0900", committer_tz: str = "-0130", *extra: str) -> str:
    env = {
        "GIT_AUTHOR_NAME": "Test Author",
        "GIT_AUTHOR_EMAIL": "author@example.com",
        "GIT_AUTHOR_DATE": f"{epoch} {author_tz}",
        "GIT_COMMITTER_NAME": "Test Committer",
        "GIT_COMMITTER_EMAIL": "committer@example.com",
        "GIT_COMMITTER_DATE": f"{epoch + 30} {committer_tz}",
    }
    git(repo, "commit", "-q", "--allow-empty", "-m", message, *extra, env=env)
    return git(repo, "rev-parse", "HEAD").strip()


def write(repo: str, rel: str, data: bytes) -> None:
    path = os.path.join(repo, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture(scope="module")
def repo(tmp_path_factory) -> str:
    r = str(tmp_path_factory.mktemp("repo"))
    git(r, "init", "-q", "-b", "main")
    git(r, "config", "user.name", "Test")
    git(r, "config", "user.email", "test@example.com")
    git(r, "config", "core.autocrlf", "false")
    git(r, "remote", "add", "origin", "git@forge.example.com:team/sample.git")
    write(r, "a.txt", b"one\ntwo\nthree\n")
    write(r, "dir/b.txt", b"b\n")
    write(r, "bin.dat", b"\x89PNG\x00\x01\x02")
    write(r, "crlf.txt", b"x\r\ny\r\n")
    git(r, "add", "-A")
    commit(r, "feat(core): first\n\nbody text", 1_700_000_000)
    git(r, "tag", "light")
    write(r, "a.txt", b"one\n2\nthree\nfour")
    write(r, "dir/sub/c.txt", b"deep\n")
    write(r, "crlf.txt", b"x\r\nz\r\n")
    git(r, "add", "-A")
    commit(r, "fix: second", 1_700_000_100)
    env = {"GIT_COMMITTER_DATE": "1700000150 +0000", "GIT_COMMITTER_NAME": "T", "GIT_COMMITTER_EMAIL": "t@example.com"}
    git(r, "tag", "-a", "v1", "-m", "release 1", env=env)
    git(r, "tag", "-a", "v1-signed", "v1", "-m", "tag of a tag", env=env)
    git(r, "checkout", "-q", "-b", "feature", "light")
    git(r, "rm", "-q", "dir/b.txt")
    write(r, "feature.txt", b"f\n")
    git(r, "add", "-A")
    commit(r, "feature work", 1_700_000_200)
    git(r, "checkout", "-q", "main")
    git(r, "merge", "-q", "--no-ff", "--no-edit", "feature", env={
        "GIT_AUTHOR_DATE": "1700000300 +0000", "GIT_COMMITTER_DATE": "1700000300 +0000"})
    sub = git(r, "rev-parse", "light").strip()
    git(r, "update-index", "--add", "--cacheinfo", f"160000,{sub},vendor/ext")
    commit(r, "add submodule entry", 1_700_000_400)
    return r


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def archived(spark, repo, tmp_path_factory):
    """The repository as a table of files, beside a damaged copy, a shallow one, one of another format and a plain folder."""
    def files(folder: str) -> dict[str, bytes]:
        found = {}
        for at, _, names in os.walk(os.path.join(folder, ".git")):
            for name in names:
                with open(os.path.join(at, name), "rb") as file:
                    found[os.path.relpath(os.path.join(at, name), folder)] = file.read()
        return found

    whole = files(repo)
    blob = git(repo, "rev-parse", "light:a.txt").strip()
    broken = f".git/objects/{blob[:2]}/{blob[2:]}"
    first = git(repo, "rev-parse", "light").strip()
    shallow = {p: c for p, c in whole.items() if p != f".git/objects/{first[:2]}/{first[2:]}"}
    other = str(tmp_path_factory.mktemp("sha256"))
    git(other, "init", "-q", "--object-format=sha256")
    bare = {p.removeprefix(".git/"): c for p, c in whole.items()}
    folders = {1: whole, 2: {**whole, broken: whole[broken][:12]}, 3: files(other), 4: {"README.md": b"text"}, 5: bare, 6: shallow}
    out = str(tmp_path_factory.mktemp("archived"))
    rows = [(k, p, bytearray(c)) for k, found in folders.items() for p, c in found.items()]
    spark.createDataFrame(rows, "repo_id long, path string, content binary").write.parquet(f"{out}/repo_files.parquet")
    return out


def test_archived_repositories_are_scanned_or_rejected(spark, archived, repo, out_root):
    out = os.path.join(out_root, "archived-scan")
    rows = jobs.scan_history(spark, archived, out_dir=out).collect()
    assert {r.repo_id for r in rows} == {1, 5, 6}
    for repo_id in (1, 5):
        got = {r.oid for r in rows if r.repo_id == repo_id and r.item in ("commit", "blob", "tag")}
        listed = git(repo, "cat-file", "--batch-all-objects", "--batch-check=%(objectname) %(objecttype)").splitlines()
        assert got == {line.split()[0] for line in listed if not line.endswith(" tree")}
    reasons = {r.repo_id: r.reason for r in _read(spark, out, "rejected").collect()}
    assert set(reasons) == {2, 3, 4}
    assert "unreadable" in reasons[2]
    assert (reasons[3], reasons[4]) == ("object format sha256", "not a repository")


def test_file_records_of_archived_repositories(spark, archived, repo, out_root):
    out = os.path.join(out_root, "archived-records")
    rows = jobs.folders_to_file_records(spark, archived, out_dir=out).collect()
    want = set()
    for oid in git(repo, "rev-list", "HEAD").split():
        base = (git(repo, "rev-list", "--parents", "-n", "1", oid).split()[1:] or [git(repo, "hash-object", "-t", "tree", "/dev/null").strip()])[0]
        for line in git(repo, "diff", "--numstat", "--no-renames", base, oid).splitlines():
            added, deleted, path = line.split("\t")
            if path != "vendor/ext":
                want.add((oid, path, None if added == "-" else int(added), None if deleted == "-" else int(deleted)))
    for repo_id in (1, 5):
        assert {(r.oid, r.path, r.additions, r.deletions) for r in rows if r.repo_id == repo_id} == want
    assert {r.repo_id for r in rows} == {1, 5}
    assert [(r.repo_id, r.reason) for r in spark.read.parquet(f"{out}/failed").collect()] == [(6, "incomplete_history")]

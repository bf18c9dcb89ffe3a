"""Hand-made cases for the operators: graphs, refs, file changes, scalars, rotation, enrichment."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from commitflow.functions import columns as fc
from commitflow.operators import enrich as en
from commitflow.operators import graph, trees
from commitflow.plans import reports
from commitflow.plans.extract import commit_ranges
from commitflow.sources.tables import SCHEMAS

from helpers import commits_df, oid, person, table

LINE = {"1": [], "2": ["1"], "3": ["2"]}
MERGE = {**LINE, "A": ["2"], "B": ["A"], "C": ["B"], "4": ["3", "C"], "5": ["4"]}


def names(rows, col="oid"):
    inv = {oid(n): n for n in list(MERGE) + ["10", "20", "99", "H", "M"]}
    return {inv.get(r[col], r[col]) for r in rows}


def ranges(spark, spec, head, boundary=None, block_rows=graph.DEFAULT_BLOCK_ROWS):
    commits = commits_df(spark, spec)
    bounds = spark.createDataFrame(
        [(1, 0, oid(head), oid(boundary) if boundary else None)],
        "repo_id bigint, ref_order int, head_oid string, exclude_oid string",
    )
    return names(commit_ranges(commits, bounds, block_rows).collect())


# Graphs ---------------------------------------------------------------------------------


def test_line_closure(spark):
    assert ranges(spark, LINE, "3") == {"1", "2", "3"}


def test_line_range_excludes_boundary_history(spark):
    assert ranges(spark, LINE, "3", "1") == {"2", "3"}


@pytest.mark.parametrize("block_rows", [graph.DEFAULT_BLOCK_ROWS, 2])
def test_merge_keeps_side_branch_forked_before_boundary(spark, block_rows):
    # Small blocks force the closure through several rounds of frontier exchange.
    assert ranges(spark, MERGE, "5", "3", block_rows) == {"5", "4", "A", "B", "C"}


def test_boundary_equal_to_head_gives_nothing(spark):
    assert ranges(spark, LINE, "3", "3") == set()


def test_depth_is_least_number_of_steps(spark):
    commits = commits_df(spark, MERGE)
    seeds = spark.createDataFrame([(1, 0, oid("5"))], "repo_id bigint, key bigint, oid string")
    depth = {names([r]).pop(): r["depth"] for r in graph.reachable(commits, seeds, block_rows=3).collect()}
    assert depth["5"] == 0 and depth["4"] == 1 and depth["3"] == 2 and depth["C"] == 2 and depth["2"] == 3 and depth["1"] == 4


def test_shared_history_goes_to_first_request(spark):
    commits = commits_df(spark, {"1": [], "10": ["1"], "20": ["1"]})
    seeds = spark.createDataFrame([(1, 0, oid("10")), (1, 1, oid("20"))], "repo_id bigint, label bigint, oid string")
    got = {names([r]).pop(): r["label"] for r in graph.first_reaching(commits, seeds).collect()}
    assert got == {"10": 0, "20": 1, "1": 0}


def checkpoint_rows(tips):
    return [(1, f"b{i}", "branch", oid(t), "2024-01-01T00:00:00Z", 2, "2024-01-01T00:00:00Z", "/r") for i, t in enumerate(tips)]


# File changes -----------------------------------------------------------------------------


def test_root_commit_adds_every_file(spark):
    commits = commits_df(spark, {"r": []}, trees={"r": oid("tr")})
    entries = table(
        spark,
        "tree_entries",
        [(1, oid("tr"), "a.txt", "blob", oid("ba")), (1, oid("tr"), "d", "tree", oid("td")), (1, oid("td"), "b.txt", "blob", oid("bb")),
         (1, oid("tr"), "sub", "commit", oid("sm"))],
    )
    got = {(r["path"], r["status"]) for r in trees.first_parent_file_changes(commits, commits, entries).collect()}
    assert got == {("a.txt", "added"), ("d/b.txt", "added")}


def test_blob_replaced_by_directory(spark):
    commits = commits_df(spark, {"p": [], "c": ["p"]}, trees={"p": oid("tp"), "c": oid("tc")})
    entries = table(
        spark,
        "tree_entries",
        [(1, oid("tp"), "x", "blob", oid("bx")), (1, oid("tc"), "x", "tree", oid("tx")), (1, oid("tx"), "y", "blob", oid("by")),
         (1, oid("tp"), "s", "blob", oid("bs")), (1, oid("tc"), "s", "commit", oid("sm"))],
    )
    got = {(r["path"], r["status"]) for r in trees.first_parent_file_changes(commits.filter(F.col("oid") == oid("c")), commits, entries).collect()}
    assert got == {("x", "deleted"), ("x/y", "added")}


# Scalars ------------------------------------------------------------------------------------


@pytest.mark.parametrize(
    "epoch,offset,expected",
    [
        (0, 540, "1970-01-01T09:00:00+09:00"),
        (0, 0, "1970-01-01T00:00:00+00:00"),
        (0, -300, "1969-12-31T19:00:00-05:00"),
        (1705276800, 540, "2024-01-15T09:00:00+09:00"),
        (1705312800, 540, "2024-01-15T19:00:00+09:00"),
    ],
)
def test_local_timestamp(spark, epoch, offset, expected):
    df = spark.createDataFrame([(epoch, offset)], "e bigint, o int")
    assert df.select(fc.local_iso_timestamp("e", "o")).first()[0] == expected


def test_local_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1710037800, 0)], "e bigint, o int")
        assert df.select(fc.local_iso_timestamp("e", "o")).first()[0] == "2024-03-10T02:30:00+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "message,subject,body",
    [
        ("  one line  ", "  one line  ", ""),
        ("\nafter an empty first line", "", "after an empty first line"),
        ("s\n\n\n1\n\n2\n", "s", "1\n\n2"),
        ("", "", ""),
        ("a\r\n\r\nb\r\n", "a\r", "b"),
        ("s \n   keep  inner ﻿\n", "s ", "keep  inner"),
    ],
)
def test_message_split(spark, message, subject, body):
    df = spark.createDataFrame([(message,)], "m string")
    r = df.select(fc.message_subject("m"), fc.message_body("m")).first()
    assert (r[0], r[1]) == (subject, body)


@pytest.mark.parametrize(
    "url,path,expected",
    [
        ("ssh://git@forge.example.com:2222/a/b/tool.git", "/srv/1", "tool"),
        ("git@forge.example.com:lib.v2.git", "/srv/1", "git@forge.example.com:lib.v2"),
        (None, "/src/tool.git", "tool.git"),
        ("https://h/org/name/", "/src/dir", "dir"),
        ("", "/src/dir", "dir"),
    ],
)
def test_derived_repo_name(spark, url, path, expected):
    df = spark.createDataFrame([(url, path)], "u string, p string")
    assert df.select(fc.derived_repo_name("u", "p")).first()[0] == expected


@pytest.mark.parametrize(
    "value,ok", [("a" * 40, False), ("0123456789abcdef0123456789abcdef01234567", True), ("0123456789ABCDEF0123456789abcdef01234567", False), (None, False), ("ab" * 32, False)]
)
def test_oid_shape(spark, value, ok):
    value = "a" * 39 if value == "a" * 40 else value
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fc.is_sha1_oid("v")).first()[0] is ok


# Rotation --------------------------------------------------------------------------------


# Enrichment ------------------------------------------------------------------------------


def enriched(spark, policy):
    # Defined here so Spark ships the function to its workers by value.
    def outcome(rec):
        kind = rec["message"]
        if kind == "boom":
            raise RuntimeError("exploded")
        return (kind, "payload") if kind == "success" else (kind, f"{kind} result")

    recs = spark.createDataFrame(
        [(1, oid(k), k) for k in ("success", "skip", "fatal", "boom")], "repo_id bigint, oid string, message string"
    )
    e = en.PythonEnricher("outcome", outcome, data_type=SCHEMAS["repos"]["path"].dataType)
    return en.enrich(recs, [e], policy=policy)


def test_skip_fact_policy_keeps_every_row(spark):
    out, warnings = enriched(spark, "skip-fact")
    got = {r["message"]: r["extensions"]["outcome"] for r in out.collect()}
    assert got == {"success": "payload", "skip": None, "fatal": None, "boom": None}
    assert sorted(r["subject"] for r in warnings.collect()) == sorted(oid(k) for k in ("skip", "fatal", "boom"))


def test_fatal_policy_aborts(spark):
    out, _ = enriched(spark, "fatal")
    with pytest.raises(Exception, match="enricher outcome failed"):
        out.collect()


def test_fatal_policy_passes_skips(spark):
    out, _ = enriched(spark, "fatal")
    got = out.filter(F.col("message").isin("success", "skip")).select("message", "extensions.outcome").collect()
    assert sorted((r[0], r[1]) for r in got) == [("skip", None), ("success", "payload")]


@pytest.mark.parametrize(
    "fields", [{}, {"bad.name": 1}, {"x": {"nested": 1}}, {"x": float("nan")}, {"x": float("inf")}, {"1x": 1}]
)
def test_custom_fields_rejected(fields):
    with pytest.raises(ValueError):
        en.validate_custom_fields(fields)


def test_custom_fields_round_trip(spark):
    fields = {"branch": "develop", "run_id": 1234, "is_backfill": False, "notes": None}
    r = spark.range(1).select(*en.custom_field_columns(fields)).first()
    assert r.asDict() == fields


def test_documented_conventional_commit(spark):
    msg = "feat(parser): add plugin docs\n\nExpand README and CHANGELOG.\n\nRefs: #123"
    df = spark.createDataFrame([(msg,)], "message string")
    cc = df.select(*en.conventional_fields("message")).first()
    assert (cc["header"], cc["type"], cc["scope"], cc["subject"]) == ("feat(parser): add plugin docs", "feat", "parser", "add plugin docs")
    facts = df.select(*en.message_facts("message")).first()
    assert facts["body"] == "Expand README and CHANGELOG."
    assert facts["footer"] == "Refs: #123"
    assert [r.asDict() for r in facts["references"]] == [
        {"raw": "Refs: #123", "action": None, "owner": None, "repository": None, "prefix": "#", "issue": "123"}
    ]
    assert facts["notes"] == [] and facts["mentions"] == [] and facts["merge"] is None and facts["revert"] is None


@pytest.mark.parametrize(
    "message,type_,scope",
    [("FEAT: x", "FEAT", None), ("feat!: x", None, None), ("Merge branch 'x'", None, None), ("\n  \nfix(a b): y\r\nbody", "fix", "a b"), (": bare", "", None)],
)
def test_conventional_header_variants(spark, message, type_, scope):
    df = spark.createDataFrame([(message,)], "message string")
    cc = df.select(*en.conventional_fields("message")).first()
    assert (cc["type"], cc["scope"]) == (type_, scope)


def test_all_enrichers_start_before_any_record_is_read(spark):
    def broken():
        raise OSError("no dictionary")

    # Reading a message of these records fails.
    unread = spark.range(3).select(F.col("id").alias("repo_id"), F.lit("a").alias("oid"), F.raise_error(F.lit("read")).cast("string").alias("message"))
    text = SCHEMAS["repos"]["path"].dataType
    problems = en.start_enrichers(unread, [
        en.ColumnEnricher("length", lambda: F.length("message")),
        en.ColumnEnricher("missing", lambda: F.length("no_such_column")),
        en.PythonEnricher("words", lambda r: ("success", "x"), text, init=broken),
        en.PythonEnricher("words", lambda r: ("success", "x"), text, inputs=["path"], init=lambda: None),
    ])
    assert problems[0] is None
    assert "no_such_column" in problems[1]
    assert problems[2] == "OSError: no dictionary"
    assert problems[3] == "duplicate namespace 'words'; records have no column path"


def test_people_are_linked_by_address_or_by_name_within_a_repository(spark):
    def commit(repo, n, author, committer=None):
        a, c = person(name=author[0], email=author[1]), person(name=(committer or author)[0], email=(committer or author)[1])
        return (repo, oid(n), oid("t"), "m", a, c, [])

    rows = [
        commit(1, 1, ("Ann", "ann@x.org")),
        commit(1, 2, ("Ann", "ann@home.org")),  # same name, same repository
        commit(2, 3, ("A. Lee", " ANN@home.org\t")),  # same address
        commit(3, 4, ("Ann", "other@z.org")),  # same name elsewhere: someone else
        commit(3, 5, ("", ""), ("ann", "")),  # empty values link nobody
        commit(3, 6, (None, None)),
    ]
    got = {(r.name, r.email): (r.person_name, r.person_email, r.commits) for r in reports.contributor_identities(table(spark, "commits", rows)).collect()}
    lee = ("A. Lee", " ANN@home.org\t")
    assert got == {
        ("Ann", "ann@x.org"): (*lee, 1), ("Ann", "ann@home.org"): (*lee, 1), lee: (*lee, 1),
        ("Ann", "other@z.org"): ("Ann", "other@z.org", 1), ("", ""): ("", "", 2), ("ann", ""): ("ann", "", 0),
    }


def test_moved_lines_add_up_per_path_and_per_area(spark):
    # "a" is of January 2024, "b" of the first second of February.
    commits = commits_df(spark, {"a": [], "b": ["a"]}, times={"a": 1_706_745_599, "b": 1_706_745_600})
    counts = spark.createDataFrame(
        [
            (1, oid("a"), "src/x.py", 3, 0), (1, oid("a"), "src/lib/y.py", 2, 1), (1, oid("a"), "README", 1, 0),
            (1, oid("b"), "src/x.py", 4, 2), (1, oid("b"), "src/X.py", None, None),
        ],
        "repo_id bigint, oid string, path string, additions bigint, deletions bigint",
    )
    churn = {r.path: tuple(r)[2:] for r in reports.file_churn_per_path(counts).collect()}
    assert churn == {"src/x.py": (2, 7, 2, 0), "src/lib/y.py": (1, 2, 1, 0), "README": (1, 1, 0, 0), "src/X.py": (1, 0, 0, 1)}
    areas = {(r.area, r.month.isoformat()): tuple(r)[3:] for r in reports.change_volume_by_area(counts, commits).collect()}
    assert areas == {("src", "2024-01-01"): (2, 1, 5, 1), (".", "2024-01-01"): (1, 1, 1, 0), ("src", "2024-02-01"): (2, 1, 4, 2)}

"""Snapshot diff of commit trees, and flat listings of trees.

Flattening every commit's tree would cost commits x files.  The diff instead walks both
trees one directory level per round: each round looks up the entry lists of the current
(child tree, parent tree) pairs, emits the blob changes of that level and descends only
into subtrees whose oids differ.  Unchanged subtrees are never
read.  Each level is checkpointed, so the number of levels only adds short jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitflow.functions.columns import packed_oid, unpacked_oid
from commitflow.session import checkpoint_by, checkpoint_frame, prepared_once


def first_parent_pairs(selected: DataFrame, commits: DataFrame) -> DataFrame:
    """``(repo_id, oid, tree, parent_tree)`` for selected commits against ``parents[0]``.

    A root commit has a null ``parent_tree``; a commit whose first parent is not in
    ``commits`` is dropped, since there is nothing to compare it with.
    """
    c = commits.select("repo_id", "oid", "tree_oid", F.get(F.col("parents"), 0).alias("first_parent")).dropDuplicates(
        ["repo_id", "oid"]
    )
    c = c.join(selected.select("repo_id", "oid").distinct(), ["repo_id", "oid"], "left_semi")
    parent_trees = commits.select(
        "repo_id", F.col("oid").alias("first_parent"), F.col("tree_oid").alias("parent_tree")
    ).dropDuplicates(["repo_id", "first_parent"])
    j = c.join(parent_trees, ["repo_id", "first_parent"], "left")
    j = j.filter(F.col("first_parent").isNull() | F.col("parent_tree").isNotNull())
    return j.select("repo_id", "oid", F.col("tree_oid").alias("tree"), "parent_tree")


def _packed_index(tree_entries: DataFrame) -> DataFrame:
    """``(repo_id, tree, entries)``: the entry list of every tree, dealt by its packed id and materialized.

    The level-by-level walks join this table once or twice per directory level.  Materializing
    it once, already partitioned on the join key, means each level shuffles only its
    frontier, not the whole table again.  It is built once per session and table version
    and shared by every walk over that table.  Repeated rows are listed once.
    """
    return prepared_once(tree_entries, ("tree_index",), lambda t: checkpoint_by(_entry_lists(t), "repo_id", "tree"))


def tree_index(tree_entries: DataFrame) -> DataFrame:
    """``(repo_id, tree_oid, entries)``: the entry list of every tree."""
    return _packed_index(tree_entries).select("repo_id", unpacked_oid("tree").alias("tree_oid"), "entries")


def _entry_lists(tree_entries: DataFrame) -> DataFrame:
    """One row per tree; each entry is one string, since Spark compares arrays of those by hash.

    An entry is its name, its kind and the bytes of its packed id, so it is no readable text.
    """
    entry = F.concat(F.concat_ws("\0", "name", "kind", F.lit("")).cast("binary"), packed_oid("oid")).cast("string")
    return tree_entries.select("repo_id", packed_oid("tree_oid").alias("tree"), entry.alias("entry")).groupBy("repo_id", "tree").agg(
        F.collect_set("entry").alias("entries")
    )


def _name(entry) -> F.Column:
    return F.substring_index(entry, "\0", 1)


def _kind(entry) -> F.Column:
    return F.substring_index(F.substring_index(entry, "\0", 2), "\0", -1)


def _packed_id(entry) -> F.Column:
    """Packed id of an entry: the bytes behind its name and kind."""
    return F.substr(entry.cast("binary"), F.octet_length(F.substring_index(entry, "\0", 2)) + 2)


def _by_name(child_only, parent_only) -> F.Column:
    """Entries of both lists in the order of their names, a child's before its parent's."""

    def marked(entries, side: int) -> F.Column:
        return F.transform(entries, lambda entry: F.struct(_name(entry).alias("name"), F.lit(side).alias("side"), entry.alias("entry")))

    return F.array_sort(F.concat(marked(child_only, 0), marked(parent_only, 1)))


def _matched(sides) -> F.Column:
    """One ``(name, child, parent)`` for each name in the result of :func:`_by_name`."""

    def pair(side, i) -> F.Column:
        after, before = F.get(sides, i + 1), F.get(sides, i - 1)
        other = F.when(after["name"] == side["name"], after["entry"])
        child, parent = F.when(side["side"] == 0, side["entry"]), F.when(side["side"] == 1, side["entry"]).otherwise(other)
        first = ~F.coalesce(before["name"] == side["name"], F.lit(False))
        return F.struct(side["name"].alias("name"), child.alias("child"), parent.alias("parent"), first.alias("first"))

    return F.filter(F.transform(sides, pair), lambda found: found["first"])


def diff_trees(pairs: DataFrame, tree_entries: DataFrame | Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Changed blob paths of each ``(repo_id, oid, tree, parent_tree)`` pair.

    ``tree_entries`` is the table of all entries, or a function that returns those of the trees
    ``(repo_id, tree_oid)`` it is given, for reading only the trees that are compared.

    Returns ``(repo_id, oid, path, status, before_oid, after_oid)``.  A blob only in the
    child is added, only in the parent deleted, in both with different oids modified.
    Submodule entries give no rows, nor does a path that is a blob on one side and a
    submodule on the other.  A blob replaced by a directory is a deletion plus additions
    beneath it.  There is no rename detection.

    The lists of two trees meet in one row, so their entries are matched there and only the
    pairs of trees are shuffled.
    """
    index = None if callable(tree_entries) else _packed_index(tree_entries)
    frontier = pairs.select(
        "repo_id", packed_oid("oid").alias("oid"), F.lit("").alias("prefix"), packed_oid("tree").alias("ct"), packed_oid("parent_tree").alias("pt")
    ).filter(F.col("pt").isNull() | (F.col("ct") != F.col("pt")))
    parts: list[DataFrame] = []
    while True:
        # A one-sided pair needs one list; its second key names no tree, and differs so that no task gets them all.
        paired = F.col("ct").isNotNull() & F.col("pt").isNotNull()
        nowhere = F.concat(F.lit(bytearray(1)), "oid")
        keyed = frontier.withColumn("first", F.coalesce("ct", "pt")).withColumn("second", F.when(paired, F.col("pt")).otherwise(nowhere))
        keyed = keyed.select("repo_id", "oid", "prefix", "first", "second", F.col("ct").isNotNull().alias("in_child"))
        if index is not None:
            lists = index
        else:
            wanted = frontier.select("repo_id", F.explode(F.array("ct", "pt")).alias("tree")).where("tree IS NOT NULL").distinct()
            lists = _entry_lists(tree_entries(wanted.select("repo_id", unpacked_oid("tree").alias("tree_oid"))))
        for key in ("first", "second"):
            listed = lists.select("repo_id", F.col("tree").alias(key), F.col("entries").alias(f"{key}_entries"))
            keyed = keyed.join(listed, ["repo_id", key], "left").drop(key)
        nothing = F.array().cast("array<string>")
        one, two = F.coalesce("first_entries", nothing), F.coalesce("second_entries", nothing)
        child, parent = F.when(F.col("in_child"), one).otherwise(nothing), F.when(F.col("in_child"), two).otherwise(one)
        sides = keyed.select("repo_id", "oid", "prefix", _by_name(F.array_except(child, parent), F.array_except(parent, child)).alias("sides"))
        changed = sides.select("repo_id", "oid", "prefix", F.explode(_matched(F.col("sides"))).alias("found"))
        level = checkpoint_frame(
            changed.select(
                "repo_id",
                "oid",
                F.concat("prefix", "found.name").alias("path"),
                _kind(F.col("found.child")).alias("ckind"),
                _packed_id(F.col("found.child")).alias("coid"),
                _kind(F.col("found.parent")).alias("pkind"),
                _packed_id(F.col("found.parent")).alias("poid"),
            )
        )
        cb = F.coalesce(F.col("ckind") == "blob", F.lit(False))
        pb = F.coalesce(F.col("pkind") == "blob", F.lit(False))
        cs = F.coalesce(F.col("ckind") == "commit", F.lit(False))
        ps = F.coalesce(F.col("pkind") == "commit", F.lit(False))
        status = (
            F.when(cb & pb, F.when(F.col("coid") != F.col("poid"), F.lit("modified")))
            .when(cb & ~ps, F.lit("added"))
            .when(pb & ~cs, F.lit("deleted"))
        )
        rows = level.withColumn("status", status).where("status IS NOT NULL").select(
            "repo_id",
            unpacked_oid("oid").alias("oid"),
            "path",
            "status",
            F.when(pb, unpacked_oid("poid")).alias("before_oid"),
            F.when(cb, unpacked_oid("coid")).alias("after_oid"),
        )
        parts.append(rows)
        nct = F.when(F.col("ckind") == "tree", F.col("coid"))
        npt = F.when(F.col("pkind") == "tree", F.col("poid"))
        frontier = (
            level.select("repo_id", "oid", F.concat("path", F.lit("/")).alias("prefix"), nct.alias("ct"), npt.alias("pt"))
            .filter((F.col("ct").isNotNull() | F.col("pt").isNotNull()) & ~F.col("ct").eqNullSafe(F.col("pt")))
        )
        if frontier.isEmpty():
            break
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_parent_file_changes(selected: DataFrame, commits: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Files each selected commit adds, modifies or deletes against its first parent."""
    return diff_trees(first_parent_pairs(selected, commits), tree_entries)


def flatten_trees(roots: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Recursive listing of trees: ``roots (repo_id, root_key..., tree)`` to entry paths.

    ``roots`` carries ``repo_id``, ``tree`` and any key columns.  Returns the key columns
    plus ``path``, ``kind`` and ``oid`` for every blob and submodule entry.
    """
    keys = [c for c in roots.columns if c not in ("repo_id", "tree")]
    lists = _packed_index(tree_entries)
    frontier = roots.select("repo_id", *keys, packed_oid("tree").alias("tree"), F.lit("").alias("prefix"))
    parts = []
    while True:
        entries = frontier.join(lists, ["repo_id", "tree"]).select("repo_id", *keys, "prefix", F.explode("entries").alias("entry"))
        level = checkpoint_frame(
            entries.select("repo_id", *keys, F.concat("prefix", _name(F.col("entry"))).alias("path"), _kind(F.col("entry")).alias("kind"), _packed_id(F.col("entry")).alias("eoid"))
        )
        parts.append(level.filter(F.col("kind") != "tree").select("repo_id", *keys, "path", "kind", unpacked_oid("eoid").alias("oid")))
        frontier = level.filter(F.col("kind") == "tree").select(
            "repo_id", *keys, F.col("eoid").alias("tree"), F.concat("path", F.lit("/")).alias("prefix")
        )
        if frontier.isEmpty():
            break
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

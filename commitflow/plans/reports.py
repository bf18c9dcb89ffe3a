"""Reports over extracted history: activity, cadence, hotspots, releases and fleet facts.

Each function takes distinct tables (or operator outputs) and returns a DataFrame; all
are plain aggregations, windows and joins.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitflow.functions.columns import offset_text, utc_date, utc_month
from commitflow.operators import graph, walks
from commitflow.operators.components import connected_components
from commitflow.operators.enrich import conventional_fields
from commitflow.operators.history_counts import compare_histories
from commitflow.session import checkpoint_frame


def commits_per_author_month(commits: DataFrame) -> DataFrame:
    return (
        commits.select(
            "repo_id",
            F.col("author.email").alias("author_email"),
            utc_month("committer.epoch_s").alias("month"),
            (F.size("parents") >= 2).alias("_merge"),
        )
        .groupBy("repo_id", "author_email", "month")
        .agg(F.count("*").alias("commits"), F.count_if("_merge").alias("merges"))
    )


def new_contributors_per_month(commits: DataFrame) -> DataFrame:
    first = commits.groupBy("repo_id", F.col("author.email").alias("email")).agg(
        F.min("author.epoch_s").alias("_first")
    )
    per_month = first.groupBy("repo_id", utc_month("_first").alias("month")).agg(F.count("*").alias("new_authors"))
    w = Window.partitionBy("repo_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_authors", F.sum("new_authors").over(w).cast("long"))


def main_branch_tips(refs: DataFrame) -> DataFrame:
    """``(repo_id, tip_oid)``: refs/heads/main, else refs/heads/master."""
    cands = refs.filter(F.col("full_name").isin("refs/heads/main", "refs/heads/master")).withColumn(
        "_rank", F.when(F.col("full_name") == "refs/heads/main", 0).otherwise(1)
    )
    return cands.groupBy("repo_id").agg(
        F.min_by("target_oid", "_rank").alias("tip_oid"), F.min_by("full_name", "_rank").alias("main_name")
    )


def weekly_commit_cadence(refs: DataFrame, commits: DataFrame, **kw) -> DataFrame:
    tips = main_branch_tips(refs)
    reach = graph.reachable(commits, tips.select("repo_id", F.lit(0).cast("long").alias("key"), F.col("tip_oid").alias("oid")), **kw)
    c = commits.select("repo_id", "oid", F.col("committer.epoch_s").alias("epoch"), F.col("author.email").alias("email"))
    j = reach.select("repo_id", "oid").join(c, ["repo_id", "oid"])
    day = utc_date("epoch")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return j.groupBy("repo_id", week.alias("week")).agg(
        F.count("*").alias("commits"), F.countDistinct("email").alias("authors")
    )


def commit_type_mix(commits: DataFrame) -> DataFrame:
    fields = commits.select("repo_id", F.year(utc_date("committer.epoch_s")).alias("year"), *conventional_fields("message"))
    g = fields.groupBy("repo_id", "year", F.coalesce("type", F.lit("(none)")).alias("type")).agg(
        F.count("*").alias("commits")
    )
    w = Window.partitionBy("repo_id", "year")
    return g.withColumn("share", (F.col("commits") / F.sum("commits").over(w)).cast("double"))


def fleet_repository_overview(repos: DataFrame, names: DataFrame, commits: DataFrame, refs: DataFrame) -> DataFrame:
    stats = commits.groupBy("repo_id").agg(
        F.count("*").alias("commits"),
        F.countDistinct("author.email").alias("authors"),
        F.min("committer.epoch_s").alias("_first"),
        F.max("committer.epoch_s").alias("_last"),
    )
    branches = refs.filter(F.col("full_name").startswith("refs/heads/")).groupBy("repo_id").agg(
        F.count("*").alias("branches")
    )
    j = repos.select("repo_id").join(names, "repo_id", "left").join(stats, "repo_id", "left").join(branches, "repo_id", "left")
    return j.select(
        "repo_id",
        "repo_name",
        F.coalesce("commits", F.lit(0)).cast("long").alias("commits"),
        F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
        F.coalesce("branches", F.lit(0)).cast("long").alias("branches"),
        F.timestamp_seconds("_first").alias("first_commit_at"),
        F.timestamp_seconds("_last").alias("last_commit_at"),
    )


def hot_files_topk(changes: DataFrame, k: int = 5) -> DataFrame:
    g = changes.groupBy("repo_id", "path").agg(F.count("*").alias("changes"))
    w = Window.partitionBy("repo_id").orderBy(F.col("changes").desc(), F.col("path").cast("binary"))
    return (
        g.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("repo_id", F.col("rank").cast("int"), "path", "changes")
    )


def clock_skew_commits(commits: DataFrame) -> DataFrame:
    c = commits.select("repo_id", "oid", "parents", F.col("committer.epoch_s").alias("epoch"))
    e = c.select("repo_id", "oid", "epoch", F.explode("parents").alias("parent"))
    p = c.select("repo_id", F.col("oid").alias("parent"), F.col("epoch").alias("parent_epoch"))
    j = e.join(p, ["repo_id", "parent"]).filter(F.col("parent_epoch") > F.col("epoch"))
    return j.groupBy("repo_id", "oid").agg(F.max(F.col("parent_epoch") - F.col("epoch")).cast("long").alias("skew_s"))


def timezone_mix(commits: DataFrame) -> DataFrame:
    return commits.groupBy("repo_id", offset_text("committer.offset_min").alias("offset")).agg(F.count("*").alias("commits"))


def largest_blobs_topk(blobs: DataFrame, tree_entries: DataFrame, k: int = 10) -> DataFrame:
    b = blobs.select("repo_id", "oid", "size").dropDuplicates(["repo_id", "oid"])
    w = Window.partitionBy("repo_id").orderBy(F.col("size").desc(), F.col("oid"))
    top = b.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    names = (
        tree_entries.select("repo_id", "oid", "name")
        .join(top.select("repo_id", "oid"), ["repo_id", "oid"], "left_semi")
        .groupBy("repo_id", "oid")
        .agg(F.min(F.col("name").cast("binary")).cast("string").alias("example_name"))
    )
    return top.join(names, ["repo_id", "oid"], "left").select(
        "repo_id", F.col("rank").cast("int"), "oid", "size", "example_name"
    )


def file_churn_per_path(counts: DataFrame) -> DataFrame:
    return counts.groupBy("repo_id", "path").agg(
        F.count("*").alias("changes"),
        F.coalesce(F.sum("additions"), F.lit(0)).cast("long").alias("additions"),
        F.coalesce(F.sum("deletions"), F.lit(0)).cast("long").alias("deletions"),
        F.count_if(F.col("additions").isNull()).alias("skipped"),
    )


def change_volume_by_area(counts: DataFrame, commits: DataFrame) -> DataFrame:
    c = commits.select("repo_id", "oid", utc_month("committer.epoch_s").alias("month"))
    area = F.when(F.instr("path", "/") > 0, F.substring_index("path", "/", 1)).otherwise(F.lit("."))
    j = counts.join(c, ["repo_id", "oid"]).withColumn("area", area)
    return j.groupBy("repo_id", "area", "month").agg(
        F.count("*").alias("files"),
        F.countDistinct("oid").alias("commits"),
        F.coalesce(F.sum("additions"), F.lit(0)).cast("long").alias("additions"),
        F.coalesce(F.sum("deletions"), F.lit(0)).cast("long").alias("deletions"),
    )


def fork_shared_history(commits: DataFrame) -> DataFrame:
    per = commits.select("oid", "repo_id").distinct()
    return (
        per.groupBy("oid")
        .agg(F.count("*").alias("repos"), F.min("repo_id").alias("first_repo"))
        .filter(F.col("repos") >= 2)
    )


def unreachable_commits(tips: DataFrame, commits: DataFrame, **kw) -> DataFrame:
    """Commits no ref reaches; ``tips (repo_id, tip_oid)`` are peeled ref targets."""
    seeds = tips.select("repo_id", F.lit(0).alias("label"), F.col("tip_oid").alias("oid"))
    reached = graph.first_reaching(commits, seeds, **kw).select("repo_id", "oid")
    return commits.select("repo_id", "oid").distinct().join(reached, ["repo_id", "oid"], "left_anti")


def reachable_counts_per_ref(tips: DataFrame, commits: DataFrame, **kw) -> DataFrame:
    """History size of each ref: ``tips (repo_id, full_name, tip_oid)``.

    Refs on the same commit (``HEAD``, a branch and its remote-tracking copy) share one
    history, so each distinct tip is closed once and the refs are joined back to it.
    """
    w = Window.partitionBy("repo_id").orderBy("tip_oid")
    tip_keys = tips.select("repo_id", "tip_oid").distinct().withColumn("key", F.dense_rank().over(w).cast("long"))
    keyed = tips.join(tip_keys, ["repo_id", "tip_oid"])
    counts = compare_histories(commits, tip_keys.select("repo_id", "key", F.col("tip_oid").alias("left"), F.lit(None).cast("string").alias("right")), **kw)
    broken = walks.incomplete(commits, tip_keys.select("repo_id", "key", F.col("tip_oid").alias("oid")), **kw).select("repo_id", "key", "missing_oid")
    found = keyed.join(counts.withColumnRenamed("ahead", "commits"), ["repo_id", "key"]).join(broken, ["repo_id", "key"], "left")
    return found.select("repo_id", "full_name", "commits", "merges", "roots", F.col("missing_oid").isNotNull().alias("incomplete"))


def merge_base_of_branches(refs: DataFrame, commits: DataFrame) -> DataFrame:
    """Merge base of the main branch and every other branch, with ahead and behind counts."""
    main = main_branch_tips(refs)
    branches = (
        refs.filter(F.col("full_name").startswith("refs/heads/"))
        .join(main.select("repo_id", "main_name"), "repo_id")
        .filter(F.col("full_name") != F.col("main_name"))
        .select("repo_id", F.col("full_name").alias("branch"), F.col("target_oid").alias("tip_oid"))
    )
    # Branches on the same commit share their history: each distinct tip is closed once.
    w = Window.partitionBy("repo_id").orderBy("tip_oid")
    tip_keys = branches.select("repo_id", "tip_oid").distinct().withColumn("key", F.dense_rank().over(w).cast("long"))
    keyed = branches.join(tip_keys, ["repo_id", "tip_oid"])
    pairs = tip_keys.join(main.select("repo_id", F.col("tip_oid").alias("right")), "repo_id").withColumnRenamed("tip_oid", "left")
    found = compare_histories(commits, pairs).withColumnRenamed("base", "merge_base")
    out = keyed.join(found, ["repo_id", "key"], "left")
    return out.select("repo_id", "branch", "merge_base", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ahead", "behind")))


def time_between_releases(release_tips: DataFrame, commits: DataFrame) -> DataFrame:
    """Cadence of release tags: ``release_tips (repo_id, full_name, commit_oid)``."""
    epochs = commits.select("repo_id", F.col("oid").alias("commit_oid"), F.col("committer.epoch_s").alias("epoch")).dropDuplicates(
        ["repo_id", "commit_oid"]
    )
    r = release_tips.join(epochs, ["repo_id", "commit_oid"])
    w = Window.partitionBy("repo_id").orderBy("epoch", F.col("full_name").cast("binary"))
    r = r.withColumn("key", F.row_number().over(w).cast("long"))
    r = r.withColumn("previous", F.lag("full_name").over(w)).withColumn("_prev_epoch", F.lag("epoch").over(w))
    pairs = r.select("repo_id", "key", F.col("commit_oid").alias("left"), F.lag("commit_oid").over(w).alias("right"))
    new = compare_histories(commits, pairs).select("repo_id", "key", F.col("ahead").alias("commits"))
    return r.join(new, ["repo_id", "key"], "left").select(
        "repo_id",
        "full_name",
        "previous",
        ((F.col("epoch") - F.col("_prev_epoch")) / 86400.0).cast("double").alias("days_since"),
        F.coalesce("commits", F.lit(0)).cast("long").alias("commits"),
    )


def lead_time_to_release(releases: DataFrame, commits: DataFrame, **kw) -> DataFrame:
    """First release that holds each commit, with the days from authoring to it.

    ``releases (repo_id, full_name, commit_oid)`` are ordered by commit time.  Each commit
    carries only the first release that reaches it, so history is walked once, not once per release.
    """
    times = commits.select("repo_id", F.col("oid").alias("commit_oid"), F.col("committer.epoch_s").alias("released"))
    order = Window.partitionBy("repo_id").orderBy("released", F.col("full_name").cast("binary"))
    ranked = releases.join(times, ["repo_id", "commit_oid"]).withColumn("label", F.row_number().over(order))
    first = graph.first_reaching(commits, ranked.select("repo_id", "label", F.col("commit_oid").alias("oid")), **kw)
    authored = commits.select("repo_id", "oid", F.col("author.epoch_s").alias("authored"))
    named = first.join(ranked.select("repo_id", "label", F.col("full_name").alias("release"), "released"), ["repo_id", "label"])
    days = ((F.col("released") - F.col("authored")) / 86400).alias("lead_days")
    return named.join(authored, ["repo_id", "oid"]).select("repo_id", "oid", "release", days)


def merge_cycle_time(refs: DataFrame, commits: DataFrame, **kw) -> DataFrame:
    """What each merge into the main branch landed, by whom, and how long that took.

    The main branch's line follows first parents.  Every commit belongs to the oldest commit
    of the line that reaches it, which is the merge that landed it.
    """
    tips = main_branch_tips(refs).select("repo_id", F.lit(0).cast("long").alias("key"), F.col("tip_oid").alias("oid"))
    first_parents = commits.withColumn("parents", F.slice("parents", 1, 1))
    line = graph.reachable(first_parents, tips, **kw).select("repo_id", "oid", (-F.col("depth")).cast("long").alias("label"))
    owned = graph.first_reaching(commits, line, **kw)
    facts = commits.select(
        "repo_id", "oid", F.col("author.epoch_s").alias("authored"), F.col("author.email").alias("email"),
        F.col("committer.epoch_s").alias("merged"), (F.size("parents") >= 2).alias("merge"),
    )
    merges = line.join(facts.filter("merge"), ["repo_id", "oid"]).select("repo_id", "label", F.col("oid").alias("merge_oid"), "merged")
    landed = owned.join(facts.select("repo_id", "oid", "authored", "email"), ["repo_id", "oid"])
    other = F.col("oid") != F.col("merge_oid")
    grouped = landed.join(merges, ["repo_id", "label"]).groupBy("repo_id", "merge_oid", "merged").agg(
        F.count_if(other).alias("commits"),
        F.countDistinct(F.when(other, F.col("email"))).alias("authors"),
        F.min(F.when(other, F.col("authored"))).alias("started"),
    )
    return grouped.select(
        "repo_id", F.col("merge_oid").alias("oid"), F.timestamp_seconds("merged").alias("merged_at"), "commits", "authors",
        F.timestamp_seconds("started").alias("started_at"), ((F.col("merged") - F.col("started")) / 86400).alias("cycle_days"),
    )


def files_changed_together(changes: DataFrame, commits: DataFrame, min_commits: int = 3) -> DataFrame:
    """Pairs of files that at least ``min_commits`` commits change together, merges aside.

    A file changed in fewer commits can't be part of such a pair, so it leaves before pairs are formed.
    """
    plain = commits.filter(F.size("parents") <= 1).select("repo_id", "oid")
    touched = changes.select("repo_id", "oid", "path").distinct().join(plain, ["repo_id", "oid"], "left_semi")
    often = touched.groupBy("repo_id", "path").agg(F.count("*").alias("n")).filter(F.col("n") >= min_commits)
    kept = checkpoint_frame(touched.join(often, ["repo_id", "path"]))
    a = kept.select("repo_id", "oid", F.col("path").alias("path_a"), F.col("n").alias("n_a"))
    b = kept.select("repo_id", "oid", F.col("path").alias("path_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, ["repo_id", "oid"]).filter(F.col("path_a") < F.col("path_b"))
    counted = pairs.groupBy("repo_id", "path_a", "path_b", "n_a", "n_b").agg(F.count("*").alias("commits"))
    share = (F.col("commits") / (F.col("n_a") + F.col("n_b") - F.col("commits"))).alias("share")
    return counted.filter(F.col("commits") >= min_commits).select("repo_id", "path_a", "path_b", "commits", share)


def contributor_identities(commits: DataFrame) -> DataFrame:
    """Name and email spellings of authors and committers, with the person each belongs to.

    Spellings belong together if their emails are equal apart from ASCII case and outer white
    space, or if one repository holds the same name with both.  Empty values link nothing.
    Every spelling of such a group is linked to the group's smallest one only, so the links
    stay as many as the spellings.
    """
    def spelling(role: str):
        return F.struct(*[F.coalesce(F.col(f"{role}.{c}"), F.lit("")).alias(c) for c in ("email", "name")])

    roles = F.array(*[F.struct(spelling(r).alias("who"), F.lit(n).alias("authored")) for r, n in (("author", 1), ("committer", 0))])
    used = commits.select("repo_id", F.explode(roles).alias("r")).groupBy("repo_id", "r.who").agg(F.sum("r.authored").alias("commits"))
    used = checkpoint_frame(used)
    people = used.groupBy("who").agg(F.sum("commits").alias("commits"))

    address = F.translate(F.btrim("who.email", F.lit(" \t\n\x0b\x0c\r")), ascii_uppercase, ascii_lowercase)
    links = None
    for spellings, key in ((people.withColumn("address", address), ["address"]), (used.withColumn("name", F.col("who.name")), ["repo_id", "name"])):
        spellings = spellings.filter(F.col(key[-1]) != "").select(*key, "who")
        smallest = spellings.groupBy(*key).agg(F.min("who").alias("b"))
        linked = spellings.join(smallest, key).select(F.col("who").alias("a"), "b")
        links = linked if links is None else links.union(linked)
    persons = connected_components(links).withColumnRenamed("node", "who")
    person = F.coalesce("component", "who")
    return people.join(persons, "who", "left").select(
        "who.name", "who.email", person["name"].alias("person_name"), person["email"].alias("person_email"), "commits"
    )

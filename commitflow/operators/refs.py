"""Ref resolution: peel tag objects, resolve requested refs, classify ref types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitflow.functions.columns import is_sha1_oid
from commitflow.session import checkpoint_frame


def peel_tags(tags: DataFrame) -> DataFrame:
    """Final target of every tag object, following tags of tags.

    Returns ``(repo_id, tag_oid, final_oid, depth, cyclic)``: ``depth`` is the number of
    tag objects passed, ``final_oid`` the first non-tag object reached.  A chain that
    loops is ``cyclic`` with null ``final_oid`` and ``depth``.  Chains are short, so the
    walk advances the unfinished rows one tag per join until none remain; a chain longer
    than its repository's tag count must have looped.
    """
    tag_links = tags.select("repo_id", "tag_oid", "target_oid").dropDuplicates(["repo_id", "tag_oid"])
    tag_counts = tag_links.groupBy("repo_id").agg(F.count("*").alias("_tags"))
    nxt = tag_links.select(
        "repo_id", F.col("tag_oid").alias("_at"), F.col("target_oid").alias("_next")
    )
    state = tag_links.select(
        "repo_id", "tag_oid", F.col("target_oid").alias("cur"), F.lit(1).alias("depth")
    )
    done_parts = []
    while True:
        step = state.join(nxt.withColumnRenamed("_at", "cur"), ["repo_id", "cur"], "left")
        finished = step.filter(F.col("_next").isNull()).select(
            "repo_id", "tag_oid", F.col("cur").alias("final_oid"), "depth", F.lit(False).alias("cyclic")
        )
        done_parts.append(finished)
        state = (
            step.filter(F.col("_next").isNotNull())
            .select("repo_id", "tag_oid", F.col("_next").alias("cur"), (F.col("depth") + 1).alias("depth"))
            .join(tag_counts, "repo_id")
        )
        looped = state.filter(F.col("depth") > F.col("_tags")).select(
            "repo_id",
            "tag_oid",
            F.lit(None).cast("string").alias("final_oid"),
            F.lit(None).cast("int").alias("depth"),
            F.lit(True).alias("cyclic"),
        )
        done_parts.append(looped)
        state = checkpoint_frame(state.filter(F.col("depth") <= F.col("_tags")).drop("_tags"), small=True)
        if state.isEmpty():
            break
    out = done_parts[0]
    for p in done_parts[1:]:
        out = out.unionByName(p)
    return out


def peel_target(df: DataFrame, peeled: DataFrame, target_col: str = "target_oid") -> DataFrame:
    """Add ``peeled_oid`` (null for a tag loop) and ``tag_depth`` to rows with a target oid."""
    p = peeled.select(
        "repo_id",
        F.col("tag_oid").alias(target_col),
        F.col("tag_oid").alias("_tag"),
        F.col("final_oid").alias("_final"),
        F.col("depth").alias("_depth"),
        F.col("cyclic").alias("_cyclic"),
    )
    j = df.join(p, ["repo_id", target_col], "left")
    return (
        j.withColumn("is_tag_object", F.col("_tag").isNotNull())
        .withColumn("peeled_oid", F.when(F.col("_tag").isNull(), F.col(target_col)).otherwise(F.col("_final")))
        .withColumn(
            "tag_depth", F.when(F.col("_tag").isNull(), F.lit(0)).otherwise(F.col("_depth")).cast("int")
        )
        .drop("_tag", "_final", "_depth", "_cyclic")
    )


def commit_keys(commits: DataFrame, name: str, needed: DataFrame | None = None) -> DataFrame:
    """Distinct ``(repo_id, name)`` of commit oids plus ``_commit``, a copy of the oid.

    ``needed`` (with ``repo_id`` and ``name``) limits the lookup to those keys before
    deduplication, so a handful of lookups never shuffles the whole commits table.  Pass a
    materialized ``needed``: a lazy one that the caller joins again repeats its plan.
    """
    c = commits.select("repo_id", F.col("oid").alias(name))
    if needed is not None:
        keys = needed.select("repo_id", name).filter(F.col(name).isNotNull()).distinct()
        c = c.join(keys, ["repo_id", name], "left_semi")
    return c.distinct().withColumn("_commit", F.col(name))


def peel_tag_refs(refs: DataFrame, tags: DataFrame, commits: DataFrame) -> DataFrame:
    """Every ``refs/tags/`` ref mapped to the commit it finally points at."""
    tag_refs = refs.filter(F.col("full_name").startswith("refs/tags/")).select(
        "repo_id", "full_name", "target_oid"
    )
    p = checkpoint_frame(peel_target(tag_refs, peel_tags(tags)), small=True)
    j = p.join(commit_keys(commits, "peeled_oid", p), ["repo_id", "peeled_oid"], "left")
    return j.select(
        "repo_id",
        "full_name",
        F.col("tag_depth").alias("depth"),
        (F.col("is_tag_object")).alias("annotated"),
        F.col("_commit").alias("commit_oid"),
    )


def peeled_ref_tips(refs: DataFrame, tags: DataFrame, commits: DataFrame) -> DataFrame:
    """``(repo_id, full_name, tip_oid)`` for every ref whose target peels to a commit."""
    p = checkpoint_frame(peel_target(refs.select("repo_id", "full_name", "target_oid"), peel_tags(tags)), small=True)
    return p.join(commit_keys(commits, "peeled_oid", p), ["repo_id", "peeled_oid"]).select(
        "repo_id", "full_name", F.col("_commit").alias("tip_oid")
    )


# Lookup order of a requested name: the name itself, then under refs/, refs/tags/,
# refs/heads/, refs/remotes/ and as a remote's HEAD.
def _candidates() -> list:
    return [
        F.col("ref"),
        F.concat(F.lit("refs/"), F.col("ref")),
        F.concat(F.lit("refs/tags/"), F.col("ref")),
        F.concat(F.lit("refs/heads/"), F.col("ref")),
        F.concat(F.lit("refs/remotes/"), F.col("ref")),
        F.concat(F.lit("refs/remotes/"), F.col("ref"), F.lit("/HEAD")),
    ]

_TAGS_POS = 2
_HEADS_POS = 3


def resolve_refs(
    requests: DataFrame, refs: DataFrame, tags: DataFrame, commits: DataFrame, peeled: DataFrame | None = None
) -> DataFrame:
    """Resolve and classify requested refs.

    ``requests (repo_id, ref_order, ref)`` to ``(repo_id, ref_order, ref, ref_type,
    head_oid, resolved)``.  The first candidate name present in ``refs`` gives the target;
    failing that, a 40-hex name that is a commit is its own target.  Targets are peeled
    through tag objects; ``head_oid`` is the peeled commit, null when it is no commit.
    ``ref_type``, first match wins: a branch under refs/heads/; a tag under refs/tags/
    (annotated when it points at a tag object); a raw commit id; anything else that
    resolved is a branch; the rest is a commit id.
    """
    if peeled is None:
        peeled = peel_tags(tags)
    req = requests.select("repo_id", "ref_order", "ref")
    cand = req.select("repo_id", "ref_order", F.posexplode(F.array(*_candidates())).alias("pos", "name"))
    r = refs.select("repo_id", F.col("full_name").alias("name"), "target_oid")
    tag_objs = tags.select("repo_id", F.col("tag_oid").alias("target_oid"), F.lit(True).alias("_tagobj")).distinct()
    hits = cand.join(r, ["repo_id", "name"]).join(tag_objs, ["repo_id", "target_oid"], "left")
    found = hits.groupBy("repo_id", "ref_order").agg(
        F.min_by("target_oid", "pos").alias("lookup_target"),
        F.max(F.when(F.col("pos") == _HEADS_POS, True)).alias("_is_head"),
        F.max(F.when(F.col("pos") == _TAGS_POS, F.coalesce(F.col("_tagobj"), F.lit(False)))).alias("_tag_annot"),
    )
    j = req.join(found, ["repo_id", "ref_order"], "left")
    j = j.join(commit_keys(commits, "ref", req.filter(is_sha1_oid("ref"))), ["repo_id", "ref"], "left")
    j = j.withColumn(
        "target_oid",
        F.coalesce(F.col("lookup_target"), F.when(is_sha1_oid("ref") & F.col("_commit").isNotNull(), F.col("ref"))),
    ).drop("_commit")
    # One row per request: materialized so the key lookup below does not repeat its plan.
    j = checkpoint_frame(peel_target(j, peeled), small=True)
    j = j.join(commit_keys(commits, "peeled_oid", j), ["repo_id", "peeled_oid"], "left")
    ref_type = (
        F.when(F.col("_is_head"), F.lit("branch"))
        .when(F.col("_tag_annot").isNotNull(), F.when(F.col("_tag_annot"), "tag-annotated").otherwise("tag-lightweight"))
        .when(is_sha1_oid("ref"), F.lit("commit-oid"))
        .when(F.col("lookup_target").isNotNull(), F.lit("branch"))
        .otherwise(F.lit("commit-oid"))
    )
    return j.select(
        "repo_id",
        "ref_order",
        "ref",
        ref_type.alias("ref_type"),
        F.col("_commit").alias("head_oid"),
        F.col("_commit").isNotNull().alias("resolved"),
    )


def dangling_refs(refs: DataFrame, tags: DataFrame, commits: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Refs whose peeled target is not a commit of their repository, with the reason."""
    p = peel_target(refs.select("repo_id", "full_name", "target_oid"), peel_tags(tags))
    # A tag loop ends on a tag object: it exists but leads to no commit.
    p = p.withColumn("final", F.when(F.col("is_tag_object") & F.col("peeled_oid").isNull(), F.lit(None)).otherwise(F.col("peeled_oid")))
    known = (
        commits.select("repo_id", F.col("oid").alias("final"), F.lit("commit").alias("_kind"))
        .unionByName(tags.select("repo_id", F.col("tag_oid").alias("final"), F.lit("tag").alias("_kind")))
        .unionByName(tree_entries.select("repo_id", F.col("tree_oid").alias("final"), F.lit("tree").alias("_kind")))
        .groupBy("repo_id", "final")
        .agg(F.max(F.col("_kind") == "commit").alias("_commit"))
    )
    j = p.join(known, ["repo_id", "final"], "left")
    j = j.filter(~F.coalesce(F.col("_commit"), F.lit(False)))
    reason = F.when(F.col("_commit").isNull() & ~(F.col("is_tag_object") & F.col("peeled_oid").isNull()), "missing_object").otherwise(
        "not_a_commit"
    )
    return j.select("repo_id", "full_name", "target_oid", reason.alias("reason"))

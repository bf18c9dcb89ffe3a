"""Record enrichment: conventional-commit fields, static custom fields, user enrichers.

Each enricher fills one namespace of an ``extensions`` struct.  Built-in enrichers are
column expressions computed once per commit (before file-grain expansion, so a message
is parsed once however many files the commit changed).  User enrichers are either
column expressions or Python callables run over Arrow batches; every one yields a
``struct<status, data, message>`` outcome and the failure policy decides what happens:

- ``skip-fact`` (default): any non-success gives a null payload and a warning row.
- ``fatal``: a ``skip`` still gives null and a warning; a ``fatal`` outcome or an
  exception aborts the job when the records are written.

No row is ever dropped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitflow.functions.columns import TRIM_PATTERN, WS_CLASS, WS_NO_LF_CLASS

NAMESPACE_PATTERN = re.compile(r"[a-z0-9-]+")
FIELD_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_-]*")
POLICIES = ("skip-fact", "fatal")

# type(scope): subject -- type is a run of ASCII word characters, the scope has no ')'
# or line break, and a '!' before ':' makes the header not match.
HEADER_PATTERN = r"(?s)\A([A-Za-z0-9_]*)(?:\(([^)\r\n]*)\))?: (.*)\z"
SCOPE_PRESENT = r"\A[A-Za-z0-9_]*\("
# Git's standard revert message.
REVERT_PATTERN = r'(?s)\ARevert "(.*)"\s*\n\s*\nThis reverts commit ([0-9a-fA-F]+)\.'
# A line that opens the footer: a breaking-change note or an issue reference.
FOOTER_START = r"(?m)^(?:BREAKING[ -]CHANGE:|[^\n]*#[0-9]+)[\s\S]*\z"
# A note runs on until the next note, reference or "Token: value" line.
NOTE_PATTERN = (
    r"(?m)^(BREAKING[ -]CHANGE):([\s\S]*?)"
    r"(?=^(?:BREAKING[ -]CHANGE:|[A-Za-z][A-Za-z-]*: |[^\n]*#[0-9])|(?!.|\n))"
)
# First lines that Git and code hosts give to merge commits.
MERGE_PATTERN = r"\AMerge (?:pull request|branch|branches|tag|tags|commit|remote-tracking branch|remote-tracking branches) "
MENTION_PATTERN = r"(?<![\w@])@([A-Za-z0-9_][A-Za-z0-9_-]*)"
# Each pattern reads a long word once: it has to start where the word does, and gives nothing back.
REFERENCE_PATTERN = r"(?m)(?:^|\G)([^\n#]*+)#([0-9]++)"
REPOSITORY_PATTERN = r"(?<![A-Za-z0-9_.-])([A-Za-z0-9_.-]++)/([A-Za-z0-9_.-]++)\z"
ACTION_PATTERN = r"(?i)\b(close[sd]?|fix(?:e[sd])?|resolve[sd]?)\W*\z"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, TRIM_PATTERN, "")


def header_of(message: Column | str) -> Column:
    """First line after leading blank lines, trailing CR removed; '' when there is none."""
    m = F.col(message) if isinstance(message, str) else message
    rest = F.regexp_replace(m, rf"\A{WS_CLASS}*\n", "")
    h = F.regexp_replace(F.substring_index(rest, "\n", 1), r"\r\z", "")
    return F.when(h.rlike(rf"\A{WS_NO_LF_CLASS}*\z"), F.lit("")).otherwise(h)


def conventional_fields(message: Column | str = "message") -> list[Column]:
    """``header, type, scope, subject`` of a conventional-commit header (nulls if none)."""
    h = header_of(message)
    matched = h.rlike(HEADER_PATTERN)
    return [
        h.alias("header"),
        F.when(matched, F.regexp_extract(h, HEADER_PATTERN, 1)).alias("type"),
        F.when(matched & h.rlike(SCOPE_PRESENT), F.regexp_extract(h, HEADER_PATTERN, 2)).alias("scope"),
        F.when(matched, F.regexp_extract(h, HEADER_PATTERN, 3)).alias("subject"),
    ]


def conventional_commit_fields(commits: DataFrame) -> DataFrame:
    return commits.select("repo_id", "oid", *conventional_fields("message"))


def message_facts(message: Column | str = "message") -> list[Column]:
    """Body, footer, notes, references, mentions, merge and revert of a message.

    The text after the header splits at the first line holding a breaking-change note or
    an issue reference: before is the body, from there on the footer (each trimmed, null
    when empty).  Notes are ``{title, text}`` from ``BREAKING CHANGE:`` lines and the lines
    that continue them; mentions are ``@name`` handles; references are ``#n`` issues, in the
    header or after it, with an optional ``owner/repository`` and action word (forms of
    close, fix and resolve).  ``merge`` is the header of a merge commit.
    """
    m = F.col(message) if isinstance(message, str) else message
    after_header = F.regexp_replace(m, rf"\A(?:{WS_CLASS}*\n)?[^\n]*(?:\n|\z)", "")
    first_footer = F.regexp_extract(after_header, FOOTER_START, 0)
    body_raw = F.left(after_header, F.length(after_header) - F.length(first_footer))
    body = F.nullif(_trim(body_raw), F.lit(""))
    footer = F.nullif(_trim(first_footer), F.lit(""))
    notes_text = F.coalesce(footer, F.lit(""))
    titles = F.regexp_extract_all(notes_text, F.lit(NOTE_PATTERN), 1)
    texts = F.regexp_extract_all(notes_text, F.lit(NOTE_PATTERN), 2)
    notes = F.transform(
        F.arrays_zip(titles.alias("title"), texts.alias("text")),
        lambda x: F.struct(F.lit("BREAKING CHANGE").alias("title"), _trim(x["text"]).alias("text")),
    )
    header = header_of(m)
    scan = F.concat_ws("\n", header, after_header)
    before = F.regexp_extract_all(scan, F.lit(REFERENCE_PATTERN), 1)
    issues = F.regexp_extract_all(scan, F.lit(REFERENCE_PATTERN), 2)

    def reference(x: Column) -> Column:
        lead = F.left(x["before"], F.length(x["before"]) - F.length(F.regexp_extract(x["before"], REPOSITORY_PATTERN, 0)))
        return F.struct(
            F.concat(F.regexp_replace(x["before"], r"\A[\s,;]+", ""), F.lit("#"), x["issue"]).alias("raw"),
            F.nullif(F.lower(F.regexp_extract(lead, ACTION_PATTERN, 1)), F.lit("")).alias("action"),
            F.nullif(F.regexp_extract(x["before"], REPOSITORY_PATTERN, 1), F.lit("")).alias("owner"),
            F.nullif(F.regexp_extract(x["before"], REPOSITORY_PATTERN, 2), F.lit("")).alias("repository"),
            F.lit("#").alias("prefix"),
            x["issue"].alias("issue"),
        )

    references = F.transform(F.arrays_zip(before.alias("before"), issues.alias("issue")), reference)
    mentions = F.regexp_extract_all(m, F.lit(MENTION_PATTERN), 1)
    revert = F.when(
        m.rlike(REVERT_PATTERN),
        F.struct(
            F.regexp_extract(m, REVERT_PATTERN, 1).alias("header"), F.regexp_extract(m, REVERT_PATTERN, 2).alias("hash")
        ),
    )
    return [
        body.alias("body"),
        footer.alias("footer"),
        notes.alias("notes"),
        references.alias("references"),
        mentions.alias("mentions"),
        F.when(header.rlike(MERGE_PATTERN), header).alias("merge"),
        revert.alias("revert"),
    ]


def conventional_commits_payload(message: Column | str = "message") -> Column:
    """The full conventional-commit payload as one struct."""
    return F.struct(*conventional_fields(message), *message_facts(message))


def breaking_change_commits(commits: DataFrame) -> DataFrame:
    """Commits that declare a breaking change by a '!' marker or a BREAKING CHANGE note."""
    h = header_of("message")
    bang = h.rlike(r"\A[A-Za-z0-9_]*(?:\([^)\r\n]*\))?!: ")
    facts = message_facts("message")
    notes = facts[2]
    df = commits.select(
        "repo_id",
        "oid",
        h.alias("header"),
        bang.alias("bang"),
        notes,
        F.regexp_extract(h, r"\A([A-Za-z0-9_]*)", 1).alias("_type"),
    )
    df = df.withColumn("note", F.get(F.col("notes"), 0).getField("text"))
    df = df.filter(F.col("bang") | (F.size("notes") > 0))
    return df.select(
        "repo_id",
        "oid",
        "header",
        F.nullif(F.col("_type"), F.lit("")).alias("type"),
        F.col("bang").alias("header_marker"),
        (F.size("notes") > 0).alias("footer_note"),
        "note",
    )


# Custom fields -----------------------------------------------------------------------


def validate_custom_fields(fields: dict) -> None:
    """Reject an empty map, bad names, nested values and non-finite numbers."""
    if not isinstance(fields, dict) or not fields:
        raise ValueError("custom fields need at least one entry")
    for name, value in fields.items():
        if not isinstance(name, str) or not FIELD_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"invalid custom field name: {name!r}")
        if value is None or isinstance(value, (str, bool)):
            continue
        if isinstance(value, (int, float)):
            if isinstance(value, float) and not math.isfinite(value):
                raise ValueError(f"custom field {name!r} must be a finite number")
            continue
        raise ValueError(f"custom field {name!r} must be a string, finite number, boolean or null")


def _literal(value) -> Column:
    if value is None:
        return F.lit(None).cast("string")
    if isinstance(value, bool):
        return F.lit(value).cast("boolean")
    if isinstance(value, int):
        return F.lit(value).cast("long")
    if isinstance(value, float):
        return F.lit(value).cast("double")
    return F.lit(value).cast("string")


def custom_field_columns(fields: dict, prefix: str = "") -> list[Column]:
    validate_custom_fields(fields)
    return [_literal(v).alias(f"{prefix}{k}") for k, v in fields.items()]


def custom_fields_payload(fields: dict) -> Column:
    return F.struct(*custom_field_columns(fields))


# User enrichers ----------------------------------------------------------------------


@dataclass
class ColumnEnricher:
    """An enricher written as a column expression over the record's columns.

    ``build()`` returns either the payload itself (always a success) or, with
    ``outcome=True``, a ``struct<status string, data ..., message string>``.
    """

    namespace: str
    build: Callable[[], Column]
    outcome: bool = False


@dataclass
class PythonEnricher:
    """An enricher written as a Python function of one record (a dict of its columns).

    ``fn`` returns ``("success", data)``, ``("skip", message)`` or ``("fatal", message)``;
    an exception counts as fatal.  ``data_type`` is the payload's Spark type; ``init``
    runs once per task before the first record, and must have no side effects, as tasks
    may be retried.
    """

    namespace: str
    fn: Callable[[dict], tuple]
    data_type: T.DataType
    inputs: list[str] = field(default_factory=lambda: ["oid", "message"])
    init: Callable[[], None] | None = None


def _outcome_type(data_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("status", T.StringType()),
            T.StructField("data", data_type),
            T.StructField("message", T.StringType()),
        ]
    )


def _namespace_problems(enrichers: list) -> list[str | None]:
    problems, seen = [], set()
    for e in enrichers:
        if not NAMESPACE_PATTERN.fullmatch(e.namespace or ""):
            problems.append(f"invalid namespace {e.namespace!r}")
        else:
            problems.append(f"duplicate namespace {e.namespace!r}" if e.namespace in seen else None)
        seen.add(e.namespace)
    return problems


def validate_enrichers(enrichers: list) -> None:
    problems = [p for p in _namespace_problems(enrichers) if p]
    if problems:
        raise ValueError("; ".join(problems))


def _column_problem(records: DataFrame, e) -> str | None:
    """Why an enricher can't work on the columns of ``records``; only the plan is looked at."""
    if isinstance(e, PythonEnricher):
        missing = [c for c in e.inputs if c not in records.columns]
        return f"records have no column {', '.join(missing)}" if missing else None
    try:
        records.select(e.build())
    except Exception as exc:  # whatever building or resolving the expression raises is its failure to start
        return f"{type(exc).__name__}: {exc}".split("\n", 1)[0]
    return None


def start_enrichers(records: DataFrame, enrichers: list) -> list[str | None]:
    """Start every enricher and say what is wrong with each, null for those that started.

    Column expressions are resolved against the columns of ``records``.  ``init`` of Python
    enrichers runs in Spark tasks, where it has to work later.  No record is read.
    """
    inits = [(n, e.init) for n, e in enumerate(enrichers) if isinstance(e, PythonEnricher) and e.init is not None]

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in rows["id"]:
                n, init = inits[i]
                try:
                    init()
                except Exception as exc:  # reported with the failures of the other enrichers
                    yield pd.DataFrame({"n": [n], "problem": [f"{type(exc).__name__}: {exc}"]})

    failed = {}
    if inits:
        tasks = records.sparkSession.range(0, len(inits), 1, len(inits))
        failed = {row.n: row.problem for row in tasks.mapInPandas(start, "n int, problem string").collect()}
    found = zip(_namespace_problems(enrichers), (_column_problem(records, e) for e in enrichers), map(failed.get, range(len(enrichers))), strict=True)
    return ["; ".join(filter(None, problems)) or None for problems in found]


def _run_python_enricher(df: DataFrame, e: PythonEnricher, col_name: str) -> DataFrame:
    out_type = _outcome_type(e.data_type)
    schema = T.StructType(df.schema.fields + [T.StructField(col_name, out_type)])
    fn, init = e.fn, e.init

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if init is not None:
            init()
        for pdf in batches:
            results = []
            for rec in pdf[e.inputs].to_dict("records"):
                try:
                    status, payload = fn(rec)
                except Exception as exc:  # an exception is a fatal outcome
                    status, payload = "fatal", f"{type(exc).__name__}: {exc}"
                if status == "success":
                    results.append({"status": "success", "data": payload, "message": None})
                else:
                    results.append({"status": status, "data": None, "message": str(payload)})
            pdf = pdf.copy()
            pdf[col_name] = results
            yield pdf

    return df.mapInPandas(apply, schema)


def enrich(records: DataFrame, enrichers: list, policy: str = "skip-fact", subject: Column | None = None):
    """Add ``extensions`` (one field per namespace) and return ``(records, warnings)``.

    ``warnings`` has ``(repo_id, code, level, subject, namespace, message)`` rows for every
    non-success outcome; ``subject`` names the fact (``oid`` or ``oid/path``).  Under the
    ``fatal`` policy a fatal outcome raises when ``extensions`` is evaluated.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    validate_enrichers(enrichers)
    if subject is None:
        subject = (
            F.concat_ws("/", F.col("oid"), F.col("path")) if "path" in records.columns else F.col("oid")
        )
    df = records
    outcome_cols = []
    for i, e in enumerate(enrichers):
        name = f"_outcome_{i}"
        if isinstance(e, ColumnEnricher):
            c = e.build()
            if not e.outcome:
                c = F.struct(F.lit("success").alias("status"), c.alias("data"), F.lit(None).cast("string").alias("message"))
            df = df.withColumn(name, c)
        else:
            df = _run_python_enricher(df, e, name)
        outcome_cols.append((e.namespace, name))
    fields = []
    for ns, name in outcome_cols:
        o = F.col(name)
        payload = F.when(o["status"] == "success", o["data"])
        if policy == "fatal":
            payload = F.when(
                o["status"] == "fatal",
                F.raise_error(F.concat(F.lit(f"enricher {ns} failed on "), subject, F.lit(": "), F.coalesce(o["message"], F.lit("")))),
            ).otherwise(payload)
        fields.append(payload.alias(ns))
    warn_parts = []
    for ns, name in outcome_cols:
        o = F.col(name)
        warn_parts.append(
            df.filter(o["status"] != "success").select(
                "repo_id",
                F.lit("enrichment_skipped").alias("code"),
                F.lit("warning").alias("level"),
                subject.alias("subject"),
                F.lit(ns).alias("namespace"),
                o["message"].alias("message"),
            )
        )
    out = df.withColumn("extensions", F.struct(*fields)).drop(*[n for _, n in outcome_cols])
    warnings = warn_parts[0]
    for w in warn_parts[1:]:
        warnings = warnings.unionByName(w)
    return out, warnings

"""DuckDB statements that state what the batch jobs return, over the history tables as views.

Each ``*_SQL`` constant is a complete query for the job of the same subject, written
independently of the Spark code from the job's definition, so the two can be compared
on small tables (``tests/test_against_sql.py``).  Parameters are fixed at the jobs'
defaults: since 2024-01-01T00:00:00Z, run stamp 2024-01-15T09:05:00Z, three file names,
k = 10 blobs and 5 paths, 1,000 lines per file and since-ref ``origin/main``.

Reachability is a breadth-first recursive CTE keyed on ``(repo_id, k, oid)``, which keeps
each commit once per seed at its least depth.  Jobs whose result SQL cannot state (line
diffs, byte rotation, JSON text, written files) are checked by other tests instead.
"""

# White space trimmed around a message body.
WS = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
HEX40 = "[0-9a-f]{40}"
DISTINCT_COMMITS = "SELECT DISTINCT * FROM commits"

MESSAGE_PARTS_SQL = f"""
SELECT repo_id, oid,
  CASE WHEN strpos(message, chr(10)) > 0 THEN substr(message, 1, strpos(message, chr(10)) - 1) ELSE message END AS subject,
  CASE WHEN strpos(message, chr(10)) > 0
       THEN regexp_replace(substr(message, strpos(message, chr(10)) + 1), '^{WS}+|{WS}+$', '', 'g')
       ELSE '' END AS body
FROM ({DISTINCT_COMMITS})
"""

def local_time_text(p):
    """ISO-8601 wall time of person column ``p`` in its own offset."""
    return f"""(strftime(make_timestamp(({p}.epoch_s + {p}.offset_min * 60) * 1000000), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN {p}.offset_min < 0 THEN '-' ELSE '+' END
  || lpad(CAST(abs({p}.offset_min) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs({p}.offset_min) % 60 AS VARCHAR), 2, '0'))"""

LOCAL_TIMESTAMPS_SQL = f"SELECT repo_id, oid, {local_time_text('author')} AS author_ts, {local_time_text('committer')} AS committer_ts FROM ({DISTINCT_COMMITS})"

DERIVED_NAME = r"""coalesce(
    CASE WHEN r.remote_url IS NOT NULL AND r.remote_url <> ''
         THEN nullif(regexp_replace(string_split(r.remote_url, '/')[-1], '\.git$', ''), '') END,
    string_split(r.path, '/')[-1])"""

REPOSITORY_NAMES_SQL = f"""
SELECT r.repo_id,
  CASE WHEN l.name_override IS NOT NULL THEN l.name_override ELSE {DERIVED_NAME} END AS repo_name,
  CASE WHEN l.url_override IS NOT NULL THEN l.url_override ELSE r.remote_url END AS repo_url
FROM repos r LEFT JOIN repo_labels l USING (repo_id)
"""

EFFECTIVE_FORMAT = r"coalesce(nullif(lower(regexp_replace(object_format, '^\s+|\s+$', '', 'g')), ''), 'sha1')"
UNSUPPORTED_FORMATS_SQL = f"SELECT repo_id, {EFFECTIVE_FORMAT} AS format FROM repos WHERE {EFFECTIVE_FORMAT} <> 'sha1'"

COMMIT_RECORDS_SQL = f"""
SELECT c.repo_id, c.oid, s.subject, s.body, c.author.name AS author_name, c.author.email AS author_email,
  t.author_ts, c.committer.name AS committer_name, c.committer.email AS committer_email, t.committer_ts,
  c.parents, n.repo_name, n.repo_url
FROM ({DISTINCT_COMMITS}) c
JOIN ({MESSAGE_PARTS_SQL}) s USING (repo_id, oid)
JOIN ({LOCAL_TIMESTAMPS_SQL}) t USING (repo_id, oid)
LEFT JOIN ({REPOSITORY_NAMES_SQL}) n USING (repo_id)
"""

MALFORMED_OIDS_SQL = f"""
SELECT DISTINCT source, repo_id, value FROM (
  SELECT 'refs.target_oid' AS source, repo_id, target_oid AS value FROM refs
  UNION ALL SELECT 'checkpoints.tip_oid', repo_id, tip_oid FROM checkpoints
  UNION ALL SELECT 'ref_updates.old_oid', repo_id, old_oid FROM ref_updates
  UNION ALL SELECT 'ref_updates.new_oid', repo_id, new_oid FROM ref_updates)
WHERE value IS NULL OR NOT regexp_full_match(value, '{HEX40}')
"""

COMMITS_AFTER_INSTANT_SQL = f"SELECT DISTINCT repo_id, oid, committer.epoch_s AS committer_epoch_s FROM commits WHERE committer.epoch_s * 1000 > 1704067200000"

EXPORT_FILE_NAMES_SQL = f"""
SELECT r.repo_id, CAST(s.seq AS INTEGER) AS seq,
  {DERIVED_NAME} || '-20240115T090500Z-' || lpad(CAST(s.seq AS VARCHAR), 6, '0') || '.jsonl' AS name
FROM repos r CROSS JOIN (SELECT unnest(range(1, 4)) AS seq) s
"""

# Ref resolution ---------------------------------------------------------------
REFS_D = "(SELECT DISTINCT * FROM refs)"
TAGS_D = "(SELECT DISTINCT * FROM tags)"
COMMIT_OIDS = "(SELECT DISTINCT repo_id, oid FROM commits)"

def peel_cte(src):
    # src: relation with (repo_id, k, start) ; result peeled(repo_id, k, final, depth) ; cycles give no row
    return f"""peelwalk(repo_id, k, oid, depth) AS (
    SELECT repo_id, k, start, 0 FROM {src} WHERE start IS NOT NULL
    UNION
    SELECT w.repo_id, w.k, t.target_oid, w.depth + 1 FROM peelwalk w JOIN {TAGS_D} t ON t.repo_id = w.repo_id AND t.tag_oid = w.oid
    WHERE w.depth < 64),
  peeled AS (SELECT w.repo_id, w.k, w.oid AS final, w.depth FROM peelwalk w
    WHERE NOT EXISTS (SELECT 1 FROM {TAGS_D} t WHERE t.repo_id = w.repo_id AND t.tag_oid = w.oid))"""

RESOLVE_BODY = f"""
  cand AS (
    SELECT repo_id, ref_order, ref,
      unnest([ref, 'refs/' || ref, 'refs/tags/' || ref, 'refs/heads/' || ref, 'refs/remotes/' || ref, 'refs/remotes/' || ref || '/HEAD']) AS name,
      unnest(range(6)) AS pos
    FROM (SELECT DISTINCT * FROM requests_in)),
  hits AS (SELECT c.repo_id, c.ref_order, c.pos, r.target_oid FROM cand c JOIN {REFS_D} r ON r.repo_id = c.repo_id AND r.full_name = c.name),
  look AS (SELECT repo_id, ref_order, arg_min(target_oid, pos) AS target_oid FROM hits GROUP BY ALL),
  targets AS (
    SELECT q.repo_id, q.ref_order AS k, q.ref, look.target_oid AS lookup,
      coalesce(look.target_oid,
        CASE WHEN regexp_full_match(q.ref, '{HEX40}') AND EXISTS (SELECT 1 FROM {COMMIT_OIDS} c WHERE c.repo_id = q.repo_id AND c.oid = q.ref) THEN q.ref END) AS start
    FROM (SELECT DISTINCT * FROM requests_in) q LEFT JOIN look ON look.repo_id = q.repo_id AND look.ref_order = q.ref_order),
  {peel_cte('targets')},
  resolved AS (
    SELECT t.repo_id, CAST(t.k AS INTEGER) AS ref_order, t.ref,
      CASE WHEN EXISTS (SELECT 1 FROM {REFS_D} r WHERE r.repo_id = t.repo_id AND r.full_name = 'refs/heads/' || t.ref) THEN 'branch'
           WHEN EXISTS (SELECT 1 FROM {REFS_D} r WHERE r.repo_id = t.repo_id AND r.full_name = 'refs/tags/' || t.ref) THEN
             CASE WHEN EXISTS (SELECT 1 FROM {REFS_D} r JOIN {TAGS_D} g ON g.repo_id = r.repo_id AND g.tag_oid = r.target_oid
                               WHERE r.repo_id = t.repo_id AND r.full_name = 'refs/tags/' || t.ref) THEN 'tag-annotated' ELSE 'tag-lightweight' END
           WHEN regexp_full_match(t.ref, '{HEX40}') THEN 'commit-oid'
           WHEN t.lookup IS NOT NULL THEN 'branch'
           ELSE 'commit-oid' END AS ref_type,
      c.oid AS head_oid, c.oid IS NOT NULL AS resolved
    FROM targets t LEFT JOIN peeled p ON p.repo_id = t.repo_id AND p.k = t.k
    LEFT JOIN {COMMIT_OIDS} c ON c.repo_id = p.repo_id AND c.oid = p.final)"""

def resolve_with(requests_sql):
    return f"WITH RECURSIVE requests_in AS ({requests_sql}),{RESOLVE_BODY}"

RESOLVED_REQUESTS_SQL = resolve_with("SELECT repo_id, ref_order, ref FROM requests") + "\nSELECT * FROM resolved"

PEELED_TAG_REFS_SQL = f"""
WITH RECURSIVE src AS (SELECT repo_id, full_name AS k, target_oid AS start FROM {REFS_D} WHERE starts_with(full_name, 'refs/tags/')),
  {peel_cte('src')}
SELECT s.repo_id, s.k AS full_name, CAST(p.depth AS INTEGER) AS depth, p.depth > 0 AS annotated, c.oid AS commit_oid
FROM src s LEFT JOIN peeled p ON p.repo_id = s.repo_id AND p.k = s.k
LEFT JOIN {COMMIT_OIDS} c ON c.repo_id = p.repo_id AND c.oid = p.final
"""

DANGLING_REFS_SQL = f"""
WITH RECURSIVE src AS (SELECT repo_id, full_name AS k, target_oid AS start FROM {REFS_D}),
  {peel_cte('src')}
SELECT s.repo_id, s.k AS full_name, s.start AS target_oid,
  CASE WHEN p.final IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM tags t WHERE t.repo_id = s.repo_id AND t.tag_oid = p.final)
        AND NOT EXISTS (SELECT 1 FROM tree_entries e WHERE e.repo_id = s.repo_id AND e.tree_oid = p.final)
       THEN 'missing_object' ELSE 'not_a_commit' END AS reason
FROM src s LEFT JOIN peeled p ON p.repo_id = s.repo_id AND p.k = s.k
WHERE NOT EXISTS (SELECT 1 FROM {COMMIT_OIDS} c WHERE c.repo_id = s.repo_id AND c.oid = p.final)
"""

# Blobs ----------------------------------------------------------------------------
BLOBS_D = "(SELECT DISTINCT * FROM blobs)"
BINARY_BLOBS_SQL = f"""
SELECT repo_id, oid, size,
  CASE WHEN content IS NULL THEN NULL ELSE regexp_matches(substr(hex(content), 1, 16000), '^(?:..)*?00') END AS binary
FROM {BLOBS_D}
"""
TEXT_ENCODING_SQL = f"""
SELECT repo_id, oid,
  try(decode(content)) IS NULL AS invalid_utf8,
  starts_with(hex(content), 'EFBBBF') AS bom,
  regexp_matches(hex(content), '^(?:..)*?0D0A') AS crlf,
  octet_length(content) > 0 AND right(hex(content), 2) <> '0A' AS no_final_newline,
  CAST(list_count(list_filter(regexp_extract_all(hex(content), '..'), lambda x: x = '0A'))
       + CASE WHEN octet_length(content) > 0 AND right(hex(content), 2) <> '0A' THEN 1 ELSE 0 END AS BIGINT) AS lines
FROM {BLOBS_D}
WHERE content IS NOT NULL AND NOT regexp_matches(substr(hex(content), 1, 16000), '^(?:..)*?00')
"""

# Reports on commits ---------------------------------------------------------------
COMMITS_PER_AUTHOR_MONTH_SQL = f"""
SELECT repo_id, author.email AS author_email,
  CAST(date_trunc('month', make_timestamp(committer.epoch_s * 1000000)) AS DATE) AS month,
  count(*) AS commits, count(*) FILTER (WHERE len(parents) >= 2) AS merges
FROM ({DISTINCT_COMMITS}) GROUP BY ALL
"""
NEW_CONTRIBUTORS_SQL = f"""
WITH firsts AS (
  SELECT repo_id, author.email AS email, CAST(date_trunc('month', make_timestamp(min(author.epoch_s) * 1000000)) AS DATE) AS month
  FROM ({DISTINCT_COMMITS}) GROUP BY repo_id, author.email),
 m AS (SELECT repo_id, month, count(*) AS new_authors FROM firsts GROUP BY ALL)
SELECT repo_id, month, new_authors,
  CAST(sum(new_authors) OVER (PARTITION BY repo_id ORDER BY month) AS BIGINT) AS cumulative_authors FROM m
"""
OFFSET_TXT = "CASE WHEN o < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(o) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(o) % 60 AS VARCHAR), 2, '0')"
COMMITTER_OFFSETS_SQL = f"SELECT repo_id, {OFFSET_TXT} AS offset, count(*) AS commits FROM (SELECT repo_id, committer.offset_min AS o FROM ({DISTINCT_COMMITS})) GROUP BY ALL"
CLOCK_SKEW_SQL = f"""
WITH c AS ({DISTINCT_COMMITS}),
  e AS (SELECT repo_id, oid, committer.epoch_s AS t, unnest(parents) AS parent FROM c)
SELECT e.repo_id, e.oid, max(p.committer.epoch_s - e.t) AS skew_s
FROM e JOIN c p ON p.repo_id = e.repo_id AND p.oid = e.parent
WHERE p.committer.epoch_s > e.t GROUP BY ALL
"""
SHARED_FORK_COMMITS_SQL = "SELECT oid, count(DISTINCT repo_id) AS repos, min(repo_id) AS first_repo FROM commits GROUP BY oid HAVING count(DISTINCT repo_id) >= 2"
REPOSITORY_OVERVIEW_SQL = f"""
SELECT r.repo_id, n.repo_name,
  coalesce(c.commits, 0) AS commits, coalesce(c.authors, 0) AS authors, coalesce(b.branches, 0) AS branches,
  c.first_commit_at, c.last_commit_at
FROM repos r JOIN ({REPOSITORY_NAMES_SQL}) n USING (repo_id)
LEFT JOIN (SELECT repo_id, count(DISTINCT oid) AS commits, count(DISTINCT author.email) AS authors,
    make_timestamp(min(committer.epoch_s) * 1000000) AS first_commit_at, make_timestamp(max(committer.epoch_s) * 1000000) AS last_commit_at
  FROM commits GROUP BY repo_id) c USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS branches FROM {REFS_D} WHERE starts_with(full_name, 'refs/heads/') GROUP BY repo_id) b USING (repo_id)
"""
CHECKPOINT_VIOLATIONS_SQL = f"""
WITH j AS (SELECT c.*, r.path FROM checkpoints c LEFT JOIN repos r USING (repo_id)),
 v AS (
  SELECT repo_id, 1 AS o, 'version' AS violation, ref FROM j WHERE version IS DISTINCT FROM 2
  UNION ALL SELECT repo_id, 2, 'path', ref FROM j WHERE repository_path IS DISTINCT FROM path
  UNION ALL SELECT repo_id, 3, 'ref_type', ref FROM j WHERE ref_type IS NULL OR ref_type NOT IN ('branch', 'tag-annotated', 'tag-lightweight', 'commit-oid')
  UNION ALL SELECT repo_id, 4, 'tip_oid', ref FROM j WHERE tip_oid IS NULL OR NOT regexp_full_match(tip_oid, '{HEX40}')),
 first AS (SELECT repo_id, min(o) AS o FROM v GROUP BY repo_id)
SELECT v.repo_id, any_value(v.violation) AS violation, min(v.ref) AS example_ref FROM v JOIN first USING (repo_id, o) GROUP BY v.repo_id
"""
LARGEST_BLOBS_SQL = f"""
WITH b AS (SELECT DISTINCT repo_id, oid, size FROM blobs),
 r AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY size DESC, oid) AS rank FROM b)
SELECT r.repo_id, CAST(r.rank AS INTEGER) AS rank, r.oid, r.size,
  (SELECT min(e.name) FROM tree_entries e WHERE e.repo_id = r.repo_id AND e.oid = r.oid) AS example_name
FROM r WHERE rank <= 10
"""
LINE_ROTATION_SQL = f"""
SELECT repo_id, oid, CAST((row_number() OVER (PARTITION BY repo_id ORDER BY committer.epoch_s DESC, oid) - 1) // 1000 + 1 AS INTEGER) AS file_seq
FROM ({DISTINCT_COMMITS})
"""
CONVENTIONAL_HEADERS_SQL = f"""
WITH c AS ({DISTINCT_COMMITS}),
 h AS (SELECT repo_id, oid,
   regexp_replace(string_split(regexp_replace(message, '^(?:[ \\t\\x0B\\f\\r\\p{{Zs}}\\x{{2028}}\\x{{2029}}\\x{{FEFF}}]*\\n)+', ''), chr(10))[1], '\\r$', '') AS header FROM c),
 m AS (SELECT *, regexp_full_match(header, '(\\w*)(?:\\(([^)\\r\\n]*)\\))?: (.*)', 's') AS ok FROM h)
SELECT repo_id, oid, header,
  CASE WHEN ok THEN regexp_extract(header, '^(\\w*)(?:\\(([^)\\r\\n]*)\\))?: ', 1) END AS type,
  CASE WHEN ok AND regexp_matches(header, '^\\w*\\(') THEN regexp_extract(header, '^(\\w*)(?:\\(([^)\\r\\n]*)\\))?: ', 2) END AS scope,
  CASE WHEN ok THEN regexp_extract(header, '^(\\w*)(?:\\(([^)\\r\\n]*)\\))?: (.*)$', 3) END AS subject
FROM m
"""
COMMIT_TYPE_SHARES_SQL = f"""
WITH cc AS ({CONVENTIONAL_HEADERS_SQL}),
 y AS (SELECT c.repo_id, CAST(year(make_timestamp(c.committer.epoch_s * 1000000)) AS INTEGER) AS year, coalesce(cc.type, '(none)') AS type
       FROM ({DISTINCT_COMMITS}) c JOIN cc USING (repo_id, oid))
SELECT repo_id, year, type, count(*) AS commits,
  count(*) / sum(count(*)) OVER (PARTITION BY repo_id, year) AS share FROM y GROUP BY repo_id, year, type
"""
STATIC_FIELDS_SQL = f"SELECT DISTINCT repo_id, oid, 'develop' AS branch, CAST(1234 AS BIGINT) AS run_id, false AS is_backfill, CAST(NULL AS VARCHAR) AS notes FROM commits"


# Graph --------------------------------------------------------------------------------
EDGES = f"(SELECT DISTINCT c.repo_id, c.oid, p.parent FROM (SELECT repo_id, oid, unnest(parents) AS parent FROM commits) p JOIN {COMMIT_OIDS} c ON c.repo_id = p.repo_id AND c.oid = p.oid)"
MISSING = f"(SELECT DISTINCT p.repo_id, p.oid, p.parent FROM (SELECT repo_id, oid, unnest(parents) AS parent FROM commits) p WHERE NOT EXISTS (SELECT 1 FROM {COMMIT_OIDS} c WHERE c.repo_id = p.repo_id AND c.oid = p.parent))"

def closure_cte(name, seeds):
    """name(repo_id, k, oid, depth): BFS closure of seeds(repo_id, k, oid) over parents present in commits."""
    return f"""{name}(repo_id, k, oid, depth) USING KEY (repo_id, k, oid) AS (
    SELECT s.repo_id, s.k, s.oid, 0 FROM {seeds} s JOIN {COMMIT_OIDS} c ON c.repo_id = s.repo_id AND c.oid = s.oid
    UNION
    SELECT w.repo_id, w.k, e.parent, w.depth + 1 FROM {name} w
      JOIN {EDGES} e ON e.repo_id = w.repo_id AND e.oid = w.oid
      JOIN {COMMIT_OIDS} c ON c.repo_id = e.repo_id AND c.oid = e.parent
    WHERE NOT EXISTS (SELECT 1 FROM recurring.{name} r WHERE r.repo_id = w.repo_id AND r.k = w.k AND r.oid = e.parent))"""

RES = resolve_with("SELECT repo_id, ref_order, ref FROM requests")
HEADS = "(SELECT repo_id, ref_order AS k, head_oid AS oid FROM resolved WHERE resolved)"

ANCESTOR_CLOSURE_SQL = f"""{RES},
  {closure_cte('walk', HEADS)}
SELECT w.repo_id, CAST(w.k AS INTEGER) AS ref_order, w.oid, CAST(w.depth AS INTEGER) AS depth,
  EXISTS (SELECT 1 FROM {MISSING} m WHERE m.repo_id = w.repo_id AND m.oid = w.oid) AS missing
FROM walk w
"""
FIRST_REQUEST_PER_COMMIT_SQL = f"""{RES},
  {closure_cte('walk', HEADS)}
SELECT w.repo_id, w.oid, CAST(min(w.k) AS INTEGER) AS ref_order,
  arg_min(q.ref, w.k) AS ref, CAST(count(DISTINCT w.k) AS INTEGER) AS shared
FROM walk w JOIN requests q ON q.repo_id = w.repo_id AND q.ref_order = w.k
GROUP BY w.repo_id, w.oid
"""
TIPS_SQL = f"""src AS (SELECT repo_id, full_name AS k, target_oid AS start FROM {REFS_D}),
  {peel_cte('src')},
  tips AS (SELECT p.repo_id, p.k, p.final AS oid FROM peeled p JOIN {COMMIT_OIDS} c ON c.repo_id = p.repo_id AND c.oid = p.final)"""
HISTORY_SIZE_PER_REF_SQL = f"""WITH RECURSIVE {TIPS_SQL},
  {closure_cte('walk', 'tips')}
SELECT w.repo_id, w.k AS full_name, count(*) AS commits,
  count(*) FILTER (WHERE len(c.parents) >= 2) AS merges, count(*) FILTER (WHERE len(c.parents) = 0) AS roots,
  bool_or(EXISTS (SELECT 1 FROM {MISSING} m WHERE m.repo_id = w.repo_id AND m.oid = w.oid)) AS incomplete
FROM walk w JOIN (SELECT DISTINCT repo_id, oid, parents FROM commits) c USING (repo_id, oid)
GROUP BY w.repo_id, w.k
"""
UNREACHABLE_COMMITS_SQL = f"""WITH RECURSIVE {TIPS_SQL},
  {closure_cte('walk', "(SELECT repo_id, 0 AS k, oid FROM tips)")}
SELECT DISTINCT c.repo_id, c.oid FROM {COMMIT_OIDS} c
WHERE NOT EXISTS (SELECT 1 FROM walk w WHERE w.repo_id = c.repo_id AND w.oid = c.oid)
"""
SUPPORTED = f"(SELECT repo_id FROM repos WHERE {EFFECTIVE_FORMAT} = 'sha1')"
RES_OK = resolve_with(f"SELECT repo_id, ref_order, ref FROM requests WHERE repo_id IN {SUPPORTED}")

def records_of(sel, cols):
    return f"SELECT {cols} FROM {sel} s JOIN ({COMMIT_RECORDS_SQL}) r USING (repo_id, oid)"

SNAP_SEL = f"""{RES_OK},
  {closure_cte('walk', HEADS)},
  reached AS (SELECT repo_id, oid, CAST(min(k) AS INTEGER) AS ref_order FROM walk GROUP BY ALL),
  bad AS (SELECT DISTINCT r.repo_id FROM reached r JOIN {MISSING} m USING (repo_id, oid)),
  sel AS (SELECT * FROM reached WHERE repo_id NOT IN (SELECT repo_id FROM bad))"""
ALL_REC = "s.repo_id, s.ref_order, s.oid, r.subject, r.body, r.author_name, r.author_email, r.author_ts, r.committer_name, r.committer_email, r.committer_ts, r.parents, r.repo_name, r.repo_url"
SNAPSHOT_COMMITS_SQL = SNAP_SEL + "\n" + records_of("sel", ALL_REC)
SNAPSHOT_COMMITS_AFTER_INSTANT_SQL = SNAP_SEL + "\n" + records_of("sel", "s.repo_id, s.ref_order, s.oid, r.subject, r.committer_ts, r.parents, r.repo_name") + \
    "\nJOIN (SELECT DISTINCT repo_id, oid, committer.epoch_s AS e FROM commits) t ON t.repo_id = s.repo_id AND t.oid = s.oid WHERE t.e * 1000 > 1704067200000"

BRANCH_HEADS = f"(SELECT DISTINCT r.repo_id, r.full_name AS k, r.target_oid AS oid FROM {REFS_D} r JOIN {COMMIT_OIDS} c ON c.repo_id = r.repo_id AND c.oid = r.target_oid WHERE starts_with(r.full_name, 'refs/heads/'))"
ALL_BRANCH_COMMITS_SQL = f"""WITH RECURSIVE {closure_cte('walk', BRANCH_HEADS)},
  reached AS (SELECT repo_id, oid, min(CAST(k AS BLOB)) AS kb FROM walk GROUP BY ALL),
  bad AS (SELECT DISTINCT r.repo_id FROM reached r JOIN {MISSING} m USING (repo_id, oid))
SELECT s.repo_id, s.oid, decode(s.kb) AS branch, r.subject, r.committer_ts, s.repo_id IN (SELECT repo_id FROM bad) AS incomplete
FROM reached s JOIN ({COMMIT_RECORDS_SQL}) r USING (repo_id, oid)
"""
MAIN_TIP = f"""(SELECT repo_id, 0 AS k, arg_min(target_oid, CASE full_name WHEN 'refs/heads/main' THEN 0 ELSE 1 END) AS oid
   FROM {REFS_D} WHERE full_name IN ('refs/heads/main', 'refs/heads/master') GROUP BY repo_id)"""
WEEKLY_CADENCE_SQL = f"""WITH RECURSIVE {closure_cte('walk', MAIN_TIP)}
SELECT w.repo_id, CAST(date_trunc('week', make_timestamp(c.committer.epoch_s * 1000000)) AS DATE) AS week,
  count(*) AS commits, count(DISTINCT c.author.email) AS authors
FROM walk w JOIN (SELECT DISTINCT repo_id, oid, committer, author FROM commits) c USING (repo_id, oid) GROUP BY ALL
"""
MB_SEEDS = f"""(SELECT b.repo_id, b.full_name AS k, b.target_oid AS oid FROM {REFS_D} b JOIN {MAIN_TIP} m USING (repo_id)
    WHERE starts_with(b.full_name, 'refs/heads/') AND b.full_name NOT IN ('refs/heads/main', 'refs/heads/master')
       OR (b.full_name = 'refs/heads/master' AND EXISTS (SELECT 1 FROM {REFS_D} x WHERE x.repo_id = b.repo_id AND x.full_name = 'refs/heads/main'))
  UNION ALL SELECT repo_id, '', oid FROM {MAIN_TIP})"""
BRANCH_MERGE_BASES_SQL = f"""WITH RECURSIVE {closure_cte('walk', MB_SEEDS)},
  branches AS (SELECT DISTINCT repo_id, k FROM {MB_SEEDS} WHERE k <> ''),
  mainr AS (SELECT repo_id, oid FROM walk WHERE k = ''),
  common AS (SELECT w.repo_id, w.k, w.oid FROM walk w JOIN mainr m USING (repo_id, oid) WHERE w.k <> ''),
  lowest AS (SELECT c.* FROM common c WHERE NOT EXISTS (
     SELECT 1 FROM common d JOIN {EDGES} e ON e.repo_id = d.repo_id AND e.oid = d.oid WHERE d.repo_id = c.repo_id AND d.k = c.k AND e.parent = c.oid))
SELECT b.repo_id, b.k AS branch,
  (SELECT min(l.oid) FROM lowest l WHERE l.repo_id = b.repo_id AND l.k = b.k) AS merge_base,
  (SELECT count(*) FROM walk w WHERE w.repo_id = b.repo_id AND w.k = b.k AND NOT EXISTS (SELECT 1 FROM mainr m WHERE m.repo_id = w.repo_id AND m.oid = w.oid)) AS ahead,
  (SELECT count(*) FROM mainr m WHERE m.repo_id = b.repo_id AND NOT EXISTS (SELECT 1 FROM walk w WHERE w.repo_id = m.repo_id AND w.k = b.k AND w.oid = m.oid)) AS behind
FROM branches b
"""
CP_TIPS = "(SELECT DISTINCT repo_id, tip_oid AS oid FROM checkpoints WHERE ref_type = 'branch' AND tip_oid IS NOT NULL)"
CHECKPOINT_MERGE_BASE_SQL = f"""WITH RECURSIVE tipsall AS (SELECT DISTINCT repo_id, tip_oid FROM checkpoints WHERE ref_type = 'branch'),
  {closure_cte('walk', f"(SELECT repo_id, oid AS k, oid FROM {CP_TIPS})")},
  ntips AS (SELECT repo_id, count(DISTINCT tip_oid) AS n FROM tipsall GROUP BY repo_id),
  common AS (SELECT w.repo_id, w.oid FROM walk w JOIN ntips t USING (repo_id) GROUP BY w.repo_id, w.oid, t.n HAVING count(DISTINCT w.k) = t.n),
  lowest AS (SELECT c.* FROM common c WHERE NOT EXISTS (
     SELECT 1 FROM common d JOIN {EDGES} e ON e.repo_id = d.repo_id AND e.oid = d.oid WHERE d.repo_id = c.repo_id AND e.parent = c.oid))
SELECT t.repo_id, CAST(t.n AS INTEGER) AS tips, (SELECT min(l.oid) FROM lowest l WHERE l.repo_id = t.repo_id) AS merge_base FROM ntips t
"""
RELEASE_TIPS = f"""src AS (SELECT repo_id, full_name AS k, target_oid AS start FROM {REFS_D} WHERE starts_with(full_name, 'refs/tags/')),
  {peel_cte('src')},
  rel AS (SELECT p.repo_id, p.k AS full_name, p.final AS oid, c.committer.epoch_s AS e FROM peeled p
          JOIN (SELECT DISTINCT repo_id, oid, committer FROM commits) c ON c.repo_id = p.repo_id AND c.oid = p.final),
  ordered AS (SELECT *, lag(full_name) OVER w AS previous, lag(e) OVER w AS prev_e, lag(oid) OVER w AS prev_oid FROM rel
              WINDOW w AS (PARTITION BY repo_id ORDER BY e, full_name))"""
RELEASE_INTERVALS_SQL = f"""WITH RECURSIVE {RELEASE_TIPS},
  {closure_cte('walk', "(SELECT repo_id, full_name AS k, oid FROM rel)")}
SELECT o.repo_id, o.full_name, o.previous, CAST(o.e - o.prev_e AS DOUBLE) / 86400 AS days_since,
  (SELECT count(*) FROM walk w WHERE w.repo_id = o.repo_id AND w.k = o.full_name
     AND NOT EXISTS (SELECT 1 FROM walk v WHERE v.repo_id = o.repo_id AND v.k = o.previous AND v.oid = w.oid)) AS commits
FROM ordered o
"""
SINCE_REF_COMMITS_SQL = f"""{RES_OK},
  {closure_cte('walk', HEADS)},
  sinceq AS (SELECT repo_id, 0 AS ref_order, 'origin/main' AS ref FROM repos WHERE repo_id IN {SUPPORTED}),
  scand AS (SELECT repo_id, ref_order, ref, unnest(['origin/main', 'refs/origin/main', 'refs/tags/origin/main', 'refs/heads/origin/main', 'refs/remotes/origin/main', 'refs/remotes/origin/main/HEAD']) AS name, unnest(range(6)) AS pos FROM sinceq),
  shits AS (SELECT c.repo_id, arg_min(r.target_oid, c.pos) AS start, 0 AS k FROM scand c JOIN {REFS_D} r ON r.repo_id = c.repo_id AND r.full_name = c.name GROUP BY c.repo_id),
  speelwalk(repo_id, oid, depth) AS (SELECT repo_id, start, 0 FROM shits UNION SELECT w.repo_id, t.target_oid, w.depth + 1 FROM speelwalk w JOIN {TAGS_D} t ON t.repo_id = w.repo_id AND t.tag_oid = w.oid WHERE w.depth < 64),
  since AS (SELECT w.repo_id, 0 AS k, w.oid FROM speelwalk w JOIN {COMMIT_OIDS} c ON c.repo_id = w.repo_id AND c.oid = w.oid),
  {closure_cte('swalk', 'since')},
  reached AS (SELECT w.repo_id, w.oid, CAST(min(w.k) AS INTEGER) AS ref_order FROM walk w WHERE w.repo_id IN (SELECT repo_id FROM since)
              AND NOT EXISTS (SELECT 1 FROM swalk s WHERE s.repo_id = w.repo_id AND s.oid = w.oid) GROUP BY ALL),
  bad AS (SELECT DISTINCT r.repo_id FROM reached r JOIN {MISSING} m USING (repo_id, oid)),
  sel AS (SELECT * FROM reached WHERE repo_id NOT IN (SELECT repo_id FROM bad))
""" + records_of("sel", "s.repo_id, s.ref_order, s.oid, r.subject, r.body, r.committer_ts, r.parents, r.repo_name")


# Incremental -----------------------------------------------------------------------------
INVALID_REPOS = f"(SELECT repo_id FROM ({CHECKPOINT_VIOLATIONS_SQL}))"
BOUNDS = f"""{RES},
  cpx AS (SELECT repo_id, ref, ref_type, arg_max(tip_oid, (updated_at, tip_oid)) AS tip FROM checkpoints GROUP BY ALL),
  {closure_cte('nbwalk', f"(SELECT repo_id, oid AS k, oid FROM {CP_TIPS})")},
  ntips AS (SELECT repo_id, count(DISTINCT tip_oid) AS n FROM checkpoints WHERE ref_type = 'branch' GROUP BY repo_id),
  ncommon AS (SELECT w.repo_id, w.oid FROM nbwalk w JOIN ntips t USING (repo_id) GROUP BY w.repo_id, w.oid, t.n HAVING count(DISTINCT w.k) = t.n),
  nlowest AS (SELECT c.* FROM ncommon c WHERE NOT EXISTS (
     SELECT 1 FROM ncommon d JOIN {EDGES} e ON e.repo_id = d.repo_id AND e.oid = d.oid WHERE d.repo_id = c.repo_id AND e.parent = c.oid)),
  nb AS (SELECT t.repo_id, (SELECT min(l.oid) FROM nlowest l WHERE l.repo_id = t.repo_id) AS mb FROM ntips t),
  bounds AS (
    SELECT r.repo_id, r.ref_order, r.ref, r.ref_type, r.head_oid,
      CASE WHEN x.tip IS NOT NULL OR EXISTS (SELECT 1 FROM cpx y WHERE y.repo_id = r.repo_id AND y.ref = r.ref AND y.ref_type = r.ref_type) THEN x.tip
           WHEN r.ref_type = 'branch' THEN nb.mb END AS exclude_oid,
      CASE WHEN EXISTS (SELECT 1 FROM cpx y WHERE y.repo_id = r.repo_id AND y.ref = r.ref AND y.ref_type = r.ref_type) THEN 'checkpoint'
           WHEN r.ref_type = 'branch' AND nb.mb IS NOT NULL THEN 'merge_base' ELSE 'none' END AS source
    FROM resolved r LEFT JOIN cpx x ON x.repo_id = r.repo_id AND x.ref = r.ref AND x.ref_type = r.ref_type
    LEFT JOIN nb ON nb.repo_id = r.repo_id
    WHERE r.resolved AND r.repo_id IN (SELECT DISTINCT repo_id FROM checkpoints) AND r.repo_id NOT IN {INVALID_REPOS})"""
EXTRACTION_BOUNDARIES_SQL = BOUNDS + "\nSELECT * FROM bounds"
STALE_CTE = f"""
  {closure_cte('exwalk', "(SELECT repo_id, ref_order AS k, exclude_oid AS oid FROM bounds WHERE exclude_oid IS NOT NULL)")},
  stale AS (
    SELECT b.repo_id, b.ref_order, b.exclude_oid,
      CASE WHEN NOT EXISTS (SELECT 1 FROM {COMMIT_OIDS} c WHERE c.repo_id = b.repo_id AND c.oid = b.exclude_oid) THEN b.exclude_oid
           ELSE (SELECT min(m.parent) FROM exwalk w JOIN {MISSING} m ON m.repo_id = w.repo_id AND m.oid = w.oid WHERE w.repo_id = b.repo_id AND w.k = b.ref_order) END AS missing_oid
    FROM bounds b WHERE b.exclude_oid IS NOT NULL)"""
STALE_BOUNDARIES_SQL = BOUNDS + "," + STALE_CTE + "\nSELECT * FROM stale WHERE missing_oid IS NOT NULL"
RANGE_CTE = f""",{STALE_CTE},
  plan AS (SELECT b.repo_id, b.ref_order, b.head_oid, CASE WHEN s.missing_oid IS NULL THEN b.exclude_oid END AS exclude_oid
           FROM bounds b LEFT JOIN stale s USING (repo_id, ref_order)),
  {closure_cte('hwalk', "(SELECT repo_id, ref_order AS k, head_oid AS oid FROM plan)")},
  {closure_cte('xwalk', "(SELECT repo_id, ref_order AS k, exclude_oid AS oid FROM plan WHERE exclude_oid IS NOT NULL)")},
  rng AS (SELECT h.repo_id, CAST(h.k AS INTEGER) AS ref_order, h.oid FROM hwalk h
          WHERE NOT EXISTS (SELECT 1 FROM xwalk x WHERE x.repo_id = h.repo_id AND x.k = h.k AND x.oid = h.oid))"""
COMMIT_RANGES_SQL = BOUNDS + RANGE_CTE + "\nSELECT * FROM rng"
INCREMENTAL_COMMITS_SQL = BOUNDS.replace("WHERE r.resolved AND", f"WHERE r.resolved AND r.repo_id IN {SUPPORTED} AND") + RANGE_CTE + f""",
  {closure_cte('fullwalk', "(SELECT repo_id, ref_order AS k, head_oid AS oid FROM plan)")},
  bad AS (SELECT DISTINCT w.repo_id FROM fullwalk w JOIN {MISSING} m USING (repo_id, oid)),
  sel AS (SELECT repo_id, oid, min(ref_order) AS ref_order FROM rng WHERE repo_id NOT IN (SELECT repo_id FROM bad) GROUP BY ALL)
""" + records_of("sel", ALL_REC)

# Trees ---------------------------------------------------------------------------------
TE = "(SELECT DISTINCT * FROM tree_entries)"
def flatten_cte(name, roots):
    """name(repo_id, k, path, kind, oid): every entry below roots(repo_id, k, tree)."""
    return f"""{name}(repo_id, k, path, kind, oid) AS (
    SELECT e.repo_id, r.k, e.name, e.kind, e.oid FROM {roots} r JOIN {TE} e ON e.repo_id = r.repo_id AND e.tree_oid = r.tree
    UNION ALL
    SELECT e.repo_id, f.k, f.path || '/' || e.name, e.kind, e.oid FROM {name} f JOIN {TE} e ON e.repo_id = f.repo_id AND e.tree_oid = f.oid WHERE f.kind = 'tree')"""
TIPS_TREES = f"(SELECT DISTINCT r.repo_id, r.full_name AS k, c.tree_oid AS tree FROM {REFS_D} r JOIN (SELECT DISTINCT repo_id, oid, tree_oid FROM commits) c ON c.repo_id = r.repo_id AND c.oid = r.target_oid WHERE starts_with(r.full_name, 'refs/heads/'))"
BRANCH_TIP_FILES_SQL = f"""WITH RECURSIVE {flatten_cte('flat', TIPS_TREES)}
SELECT f.repo_id, f.k AS full_name, f.path, f.kind, f.oid,
  CASE WHEN f.kind = 'blob' THEN (SELECT max(b.size) FROM blobs b WHERE b.repo_id = f.repo_id AND b.oid = f.oid) END AS size
FROM flat f WHERE f.kind IN ('blob', 'commit')
"""
CHILD_PARENT_TREES = f"""(SELECT DISTINCT c.repo_id, c.oid, c.tree_oid AS ctree, p.tree_oid AS ptree, len(c.parents) = 0 AS root
  FROM (SELECT DISTINCT repo_id, oid, tree_oid, parents FROM commits) c
  LEFT JOIN (SELECT DISTINCT repo_id, oid, tree_oid FROM commits) p ON p.repo_id = c.repo_id AND p.oid = c.parents[1]
  WHERE len(c.parents) = 0 OR p.oid IS NOT NULL)"""
FILE_CHANGES_CTE = f"""pairs AS {CHILD_PARENT_TREES},
  trees AS (SELECT DISTINCT repo_id, ctree AS tree FROM pairs UNION SELECT DISTINCT repo_id, ptree FROM pairs WHERE ptree IS NOT NULL),
  {flatten_cte('flat', "(SELECT repo_id, tree AS k, tree FROM trees)")},
  blobs_of AS (SELECT repo_id, k AS tree, path, kind, oid FROM flat WHERE kind IN ('blob', 'commit')),
  child AS (SELECT p.repo_id, p.oid, f.path, f.kind, f.oid AS boid FROM pairs p JOIN blobs_of f ON f.repo_id = p.repo_id AND f.tree = p.ctree),
  parent AS (SELECT p.repo_id, p.oid, f.path, f.kind, f.oid AS boid FROM pairs p JOIN blobs_of f ON f.repo_id = p.repo_id AND f.tree = p.ptree),
  changes AS (
    SELECT coalesce(c.repo_id, q.repo_id) AS repo_id, coalesce(c.oid, q.oid) AS oid, coalesce(c.path, q.path) AS path,
      CASE WHEN q.path IS NULL THEN 'added' WHEN c.path IS NULL THEN 'deleted' ELSE 'modified' END AS status,
      q.boid AS before_oid, c.boid AS after_oid
    FROM child c FULL OUTER JOIN parent q ON q.repo_id = c.repo_id AND q.oid = c.oid AND q.path = c.path
    WHERE coalesce(c.kind, 'blob') = 'blob' AND coalesce(q.kind, 'blob') = 'blob'
      AND (c.path IS NULL OR q.path IS NULL OR c.boid <> q.boid))"""
FIRST_PARENT_CHANGES_SQL = f"WITH RECURSIVE {FILE_CHANGES_CTE}\nSELECT * FROM changes"
HOT_FILES_SQL = f"""WITH RECURSIVE {FILE_CHANGES_CTE},
  cnt AS (SELECT repo_id, path, count(*) AS changes FROM changes GROUP BY ALL),
  rk AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY changes DESC, CAST(path AS BLOB)) AS rank FROM cnt)
SELECT repo_id, CAST(rank AS INTEGER) AS rank, path, changes FROM rk WHERE rank <= 5
"""
EMPTY_COMMITS_SQL = f"""WITH RECURSIVE {FILE_CHANGES_CTE}
SELECT p.repo_id, p.oid, len(c.parents) >= 2 AS merge
FROM pairs p JOIN (SELECT DISTINCT repo_id, oid, parents FROM commits) c USING (repo_id, oid)
WHERE NOT p.root AND NOT EXISTS (SELECT 1 FROM changes x WHERE x.repo_id = p.repo_id AND x.oid = p.oid)
"""

SNAPSHOT_DIAGNOSTICS_SQL = f"""{RES},
  {closure_cte('walk', HEADS)}
SELECT repo_id, 'unsupported_format' AS code, 'error' AS level, CAST(NULL AS VARCHAR) AS subject FROM ({UNSUPPORTED_FORMATS_SQL})
UNION ALL SELECT repo_id, 'missing_ref', 'warning', ref FROM resolved WHERE NOT resolved AND repo_id IN {SUPPORTED}
UNION ALL SELECT DISTINCT w.repo_id, 'incomplete_history', 'error', NULL FROM walk w JOIN {MISSING} m USING (repo_id, oid) WHERE w.repo_id IN {SUPPORTED}
"""
LEAD_TIME_SQL = f"""WITH RECURSIVE {TIPS_SQL},
  releases AS (SELECT t.repo_id, t.k, t.oid, c.committer.epoch_s AS at FROM tips t JOIN ({DISTINCT_COMMITS}) c USING (repo_id, oid) WHERE starts_with(t.k, 'refs/tags/')),
  {closure_cte('walk', 'releases')},
  ranked AS (SELECT w.repo_id, w.oid, w.k, r.at, row_number() OVER (PARTITION BY w.repo_id, w.oid ORDER BY r.at, CAST(w.k AS BLOB)) AS n
             FROM walk w JOIN releases r ON r.repo_id = w.repo_id AND r.k = w.k)
SELECT r.repo_id, r.oid, r.k AS release, (r.at - c.author.epoch_s) / 86400 AS lead_days
FROM ranked r JOIN ({DISTINCT_COMMITS}) c USING (repo_id, oid) WHERE n = 1
"""
MERGE_CYCLE_SQL = f"""WITH RECURSIVE
  line AS (
    SELECT c.repo_id, c.oid, c.parents, c.committer.epoch_s AS at FROM {MAIN_TIP} t JOIN ({DISTINCT_COMMITS}) c USING (repo_id, oid)
    UNION ALL
    SELECT c.repo_id, c.oid, c.parents, c.committer.epoch_s FROM line l JOIN ({DISTINCT_COMMITS}) c ON c.repo_id = l.repo_id AND c.oid = l.parents[1]),
  merges AS (SELECT * FROM line WHERE len(parents) >= 2),
  {closure_cte('above', '(SELECT repo_id, oid AS k, oid FROM merges)')},
  {closure_cte('below', '(SELECT repo_id, oid AS k, parents[1] AS oid FROM merges)')},
  landed AS (SELECT a.repo_id, a.k, c.author.email AS email, c.author.epoch_s AS t FROM above a JOIN ({DISTINCT_COMMITS}) c USING (repo_id, oid)
             WHERE a.oid <> a.k AND NOT EXISTS (SELECT 1 FROM below b WHERE b.repo_id = a.repo_id AND b.k = a.k AND b.oid = a.oid))
SELECT m.repo_id, m.oid, make_timestamp(m.at * 1000000) AS merged_at, count(l.k) AS commits, count(DISTINCT l.email) AS authors,
  make_timestamp(min(l.t) * 1000000) AS started_at, (m.at - min(l.t)) / 86400 AS cycle_days
FROM merges m LEFT JOIN landed l ON l.repo_id = m.repo_id AND l.k = m.oid GROUP BY m.repo_id, m.oid, m.at
"""
FILE_PAIRS_SQL = f"""WITH RECURSIVE {FILE_CHANGES_CTE},
  t AS (SELECT DISTINCT x.repo_id, x.oid, x.path FROM changes x JOIN (SELECT DISTINCT repo_id, oid, parents FROM commits) c USING (repo_id, oid) WHERE len(c.parents) <= 1),
  n AS (SELECT repo_id, path, count(*) AS n FROM t GROUP BY ALL),
  p AS (SELECT a.repo_id, a.path AS path_a, b.path AS path_b, count(*) AS commits
        FROM t a JOIN t b ON b.repo_id = a.repo_id AND b.oid = a.oid AND CAST(a.path AS BLOB) < CAST(b.path AS BLOB) GROUP BY ALL)
SELECT p.*, p.commits / (a.n + b.n - p.commits) AS share
FROM p JOIN n a ON a.repo_id = p.repo_id AND a.path = path_a JOIN n b ON b.repo_id = p.repo_id AND b.path = path_b WHERE p.commits >= 3
"""
# Every spelling walks to all that share an address or, within a repository, a name.
CONTRIBUTORS_SQL = f"""WITH RECURSIVE
  used AS (
    SELECT repo_id, oid, {{'email': coalesce(author.email, ''), 'name': coalesce(author.name, '')}} AS who, 1 AS authored FROM ({DISTINCT_COMMITS})
    UNION ALL SELECT repo_id, oid, {{'email': coalesce(committer.email, ''), 'name': coalesce(committer.name, '')}}, 0 FROM ({DISTINCT_COMMITS})),
  people AS (SELECT who, CAST(sum(authored) AS BIGINT) AS commits FROM used GROUP BY who),
  shared AS (
    SELECT DISTINCT who, 0 AS repo_id, translate(trim(who.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value, 'email' AS kind FROM used
    UNION ALL SELECT DISTINCT who, repo_id, who.name, 'name' FROM used),
  steps AS (SELECT DISTINCT a.who AS a, b.who AS b FROM shared a JOIN shared b USING (repo_id, value, kind) WHERE value <> ''),
  walk AS (SELECT who, who AS seen FROM people UNION SELECT w.who, s.b FROM walk w JOIN steps s ON s.a = w.seen)
SELECT who.name AS name, who.email AS email, min(seen).name AS person_name, min(seen).email AS person_email, any_value(commits) AS commits
FROM walk JOIN people USING (who) GROUP BY who
"""

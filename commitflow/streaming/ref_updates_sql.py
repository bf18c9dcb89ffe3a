"""DuckDB statements that state what the push-log streaming jobs return, once the log is drained.

A stream's final result must equal these batch statements over the whole log: arrival
order, lateness and redelivery change nothing.
"""

from commitflow.jobs_sql import COMMIT_OIDS, COMMIT_RECORDS_SQL, closure_cte

Z40 = "0" * 40
UPD = "(SELECT DISTINCT * FROM ref_updates)"
CURRENT_REF_TIPS_SQL = f"""
WITH u AS {UPD},
  l AS (SELECT repo_id, full_name, arg_max(new_oid, (pushed_at, update_id)) AS tip_oid, max(pushed_at) AS pushed_at, count(DISTINCT update_id) AS updates FROM u GROUP BY ALL)
SELECT * FROM l WHERE tip_oid <> '{Z40}'
"""
PUSHED_COMMITS_SQL = f"""WITH RECURSIVE u AS (SELECT * FROM {UPD} x WHERE new_oid <> '{Z40}' AND EXISTS (SELECT 1 FROM {COMMIT_OIDS} c WHERE c.repo_id = x.repo_id AND c.oid = x.new_oid)),
  {closure_cte('nw', "(SELECT repo_id, update_id AS k, new_oid AS oid FROM u)")},
  {closure_cte('ow', f"(SELECT repo_id, update_id AS k, old_oid AS oid FROM u WHERE old_oid <> '{Z40}')")},
  fresh AS (SELECT n.repo_id, n.k AS update_id, n.oid FROM nw n WHERE NOT EXISTS (SELECT 1 FROM ow o WHERE o.repo_id = n.repo_id AND o.k = n.k AND o.oid = n.oid)),
  sel AS (SELECT f.repo_id, f.oid, min(f.update_id) AS first_update_id FROM fresh f GROUP BY ALL)
SELECT s.repo_id, s.oid, s.first_update_id, u.full_name, r.subject, r.committer_ts
FROM sel s JOIN u ON u.update_id = s.first_update_id JOIN ({COMMIT_RECORDS_SQL}) r ON r.repo_id = s.repo_id AND r.oid = s.oid
"""


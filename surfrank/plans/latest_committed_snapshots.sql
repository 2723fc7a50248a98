-- committed manifest rows and each run's resume point
WITH m AS (
    SELECT DISTINCT ON (run_name, snapshot) run_name, snapshot, committed, max_iter,
           CASE WHEN regexp_matches(snapshot, '^iter[0-9]+$') THEN substr(snapshot, 5)::INTEGER END AS step,
           coalesce(max_iter, 30) AS cap
    FROM run_snapshots
),
points AS (
    SELECT run_name, arg_max(snapshot, step) AS snapshot, max(step) AS step, arg_max(cap, step) AS cap
    FROM m WHERE committed AND step IS NOT NULL GROUP BY run_name
)
SELECT r.run_name, p.snapshot, p.step,
  CASE WHEN p.snapshot IS NOT NULL THEN (SELECT count(*) FROM state_lines s
       WHERE s.run_name = p.run_name AND s.snapshot = p.snapshot) END AS n_lines,
  coalesce(p.cap, r.any_cap)::INTEGER AS cap, p.step >= coalesce(p.cap, r.any_cap) AS finished
FROM (SELECT run_name, max(cap) AS any_cap FROM m GROUP BY run_name) r LEFT JOIN points p USING (run_name)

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
SELECT u.run_name, u.snapshot,
  (SELECT count(*) FROM state_lines s WHERE s.run_name = u.run_name AND s.snapshot = u.snapshot) AS n_lines,
  coalesce(u.step > (SELECT max(step) FROM m c WHERE c.run_name = u.run_name AND c.committed), true) AS newer_than_committed
FROM m u WHERE NOT u.committed

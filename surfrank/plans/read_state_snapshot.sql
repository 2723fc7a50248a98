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
), parsed AS (
    SELECT DISTINCT ON (s.run_name, s.snapshot, split_part(s.line, chr(9), 1))
           s.run_name, s.snapshot, split_part(s.line, chr(9), 1) AS title,
           string_split(substr(s.line, strpos(s.line, chr(9)) + 1), '|') AS pieces
    FROM state_lines s JOIN m ON m.run_name = s.run_name AND m.snapshot = s.snapshot AND m.committed
), st AS (
    SELECT run_name, snapshot, title, pieces[1]::DOUBLE AS rank, pieces[2:] AS links FROM parsed
)
SELECT run_name, snapshot, title, rank, links FROM st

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
, ordered AS (
    SELECT run_name, snapshot, row_number() OVER (PARTITION BY run_name ORDER BY step DESC) AS k
    FROM m WHERE committed AND step IS NOT NULL
), pairs AS (
    SELECT run_name, max(snapshot) FILTER (WHERE k = 2) AS from_snapshot, max(snapshot) FILTER (WHERE k = 1) AS to_snapshot
    FROM ordered GROUP BY run_name HAVING count(*) FILTER (WHERE k = 2) > 0
)
SELECT p.run_name, p.from_snapshot, p.to_snapshot, d.l1_delta, d.n_titles
FROM pairs p JOIN (
    SELECT coalesce(o.run_name, w.run_name) AS run_name,
           sum(abs(coalesce(w.rank, 0) - coalesce(o.rank, 0))) AS l1_delta, count(*) AS n_titles
    FROM (SELECT st.run_name, st.title, st.rank FROM st JOIN pairs q
          ON q.run_name = st.run_name AND st.snapshot = q.from_snapshot) o
    FULL OUTER JOIN (SELECT st.run_name, st.title, st.rank FROM st JOIN pairs q
          ON q.run_name = st.run_name AND st.snapshot = q.to_snapshot) w
    ON o.run_name = w.run_name AND o.title = w.title
    GROUP BY 1
) d USING (run_name)

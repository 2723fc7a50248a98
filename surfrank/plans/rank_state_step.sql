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
, cur AS (
    SELECT st.run_name, st.title, st.rank, st.links, p.step FROM st JOIN points p USING (run_name, snapshot)
), n AS (
    SELECT run_name, count(*) AS n, coalesce(sum(rank) FILTER (WHERE len(links) = 0), 0) AS dmass FROM cur GROUP BY run_name
), inbound AS (
    SELECT run_name, dst AS title, sum(share) AS inbound FROM (
        SELECT run_name, unnest(links) AS dst, rank / len(links) AS share FROM cur WHERE len(links) > 0
    ) GROUP BY run_name, dst
), stepped AS (
    SELECT c.run_name, c.title, c.rank AS old,
           (1.0::DOUBLE - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + n.dmass / n.n) AS rank,
           (c.step + 1)::INTEGER AS step
    FROM cur c JOIN n USING (run_name) LEFT JOIN inbound i USING (run_name, title)
)
SELECT run_name, title, rank, step, sum(abs(rank - old)) OVER (PARTITION BY run_name) AS l1_delta FROM stepped

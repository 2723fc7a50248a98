-- each run's resume-point state, then ranks iterated per run by a recursive CTE
WITH RECURSIVE m AS (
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
),
cur AS (
    SELECT st.run_name, st.title, st.rank, st.links, p.step, p.cap
    FROM st JOIN points p ON p.run_name = st.run_name AND p.snapshot = st.snapshot
),
sizes AS (SELECT run_name, count(*) AS n FROM cur GROUP BY run_name),
occ AS (SELECT run_name, title AS src, unnest(links) AS dst FROM cur),
iter(run_name, iteration, cap, title, deg, rank, delta) AS (
    SELECT c.run_name, 0, 30, c.title, len(c.links)::BIGINT, 1.0::DOUBLE / s.n, 1e9::DOUBLE
    FROM cur c JOIN sizes s USING (run_name)
    UNION ALL
    SELECT run_name, iteration, cap, t, deg, rank, sum(abs(rank - old)) OVER (PARTITION BY run_name) AS delta FROM (
        SELECT run_name, iteration, cap, t, deg, old,
               (1.0::DOUBLE - 0.85::DOUBLE) / n + 0.85::DOUBLE * (inbound + dmass / n) AS rank
        FROM (
            SELECT p.run_name, max(p.iteration) + 1 AS iteration, max(p.cap) AS cap, x.t, sum(x.share) AS inbound,
                   max(x.old) AS old, max(x.deg) AS deg, max(p.dm) AS dmass, max(p.n) AS n
            FROM (SELECT i.*, s.n, sum(CASE WHEN i.deg = 0 THEN i.rank ELSE 0 END) OVER (PARTITION BY i.run_name) AS dm
                  FROM iter i JOIN sizes s USING (run_name)
                  WHERE i.delta >= 0.001 AND i.iteration < i.cap) p,
            LATERAL (
                SELECT o.dst AS t, p.rank / p.deg AS share, NULL::DOUBLE AS old, NULL::BIGINT AS deg
                FROM occ o WHERE o.run_name = p.run_name AND o.src = p.title
                UNION ALL SELECT p.title, 0.0::DOUBLE, p.rank, p.deg
            ) x
            GROUP BY p.run_name, x.t
        )
    ) WHERE old IS NOT NULL
),
last AS (
    SELECT i.* FROM iter i
    JOIN (SELECT run_name, max(iteration) AS it FROM iter GROUP BY run_name) l
      ON l.run_name = i.run_name AND l.it = i.iteration
)
SELECT run_name, title, rank, iteration::INTEGER AS steps FROM last

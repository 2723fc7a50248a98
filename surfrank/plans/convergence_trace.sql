-- the dump's graph, then ranks iterated by a recursive CTE (one level per step)
WITH RECURSIVE pos AS (
    SELECT shard, byte_offset, any_value(line) AS line, count(*) AS n_copies
    FROM dump_lines GROUP BY shard, byte_offset
),
parsed AS (
    SELECT shard, byte_offset, line, n_copies,
           regexp_extract(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1) AS raw_title,
           regexp_extract_all(line, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)(?:[|#]|\]\])', 1) AS raw_targets
    FROM pos
),
titled AS (
    SELECT shard, byte_offset, line, n_copies, raw_title, raw_targets, replace(replace(replace(replace(replace(raw_title, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '"'), '&apos;', '''') AS title
    FROM parsed WHERE raw_title <> ''
),
occ AS (
    SELECT shard, byte_offset, title AS src,
           unnest(generate_series(1, len(raw_targets))) AS ordinal, unnest(raw_targets) AS raw_target
    FROM titled
),
keyed AS (
    SELECT shard, byte_offset, ordinal, src, raw_target, CASE WHEN substr(replace(replace(replace(replace(replace(raw_target, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '"'), '&apos;', ''''), 1, 1) BETWEEN 'a' AND 'z' THEN upper(substr(replace(replace(replace(replace(replace(raw_target, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '"'), '&apos;', ''''), 1, 1)) || substr(replace(replace(replace(replace(replace(raw_target, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '"'), '&apos;', ''''), 2) ELSE replace(replace(replace(replace(replace(raw_target, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '"'), '&apos;', '''') END AS dst
    FROM occ
),
vertices AS (SELECT title, count(*) AS n_lines FROM titled GROUP BY title),
edges AS (
    SELECT src, dst, count(*) AS occurrences FROM keyed
    WHERE dst IN (SELECT title FROM vertices) GROUP BY src, dst
),
outdeg AS (
    SELECT v.title, coalesce(sum(e.occurrences), 0)::BIGINT AS out_degree
    FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title
),
indeg AS (
    SELECT v.title, coalesce(sum(e.occurrences), 0)::BIGINT AS in_degree, count(e.src)::BIGINT AS linking_pages
    FROM vertices v LEFT JOIN edges e ON e.dst = v.title GROUP BY v.title
),
consts AS (SELECT (SELECT count(*) FROM titled) AS n, (SELECT count(*) FROM vertices) AS v),
iter(iteration, title, out_degree, rank, delta, dmass, inbound) AS (
    SELECT 0, title, out_degree, 1.0::DOUBLE / (SELECT v FROM consts), 1e9::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM outdeg
    UNION ALL
    SELECT iteration, t, deg, rank, sum(abs(rank - old)) OVER () AS delta, dmass, inbound FROM (
        SELECT iteration, t, deg, old, dmass, inbound,
               (1.0::DOUBLE - 0.85::DOUBLE) / (SELECT n FROM consts)
               + 0.85::DOUBLE * (inbound + dmass / (SELECT n FROM consts)) AS rank
        FROM (
            SELECT max(p.iteration) + 1 AS iteration, x.t, sum(x.share) AS inbound, max(x.old) AS old,
                   max(x.deg) AS deg, max(p.dm) AS dmass
            FROM (SELECT *, sum(CASE WHEN out_degree = 0 THEN rank ELSE 0 END) OVER () AS dm FROM iter
                  WHERE delta >= 0.001 AND iteration < 30) p,
            LATERAL (
                SELECT e.dst AS t, p.rank / p.out_degree * e.occurrences AS share, NULL::DOUBLE AS old, NULL::BIGINT AS deg
                FROM edges e WHERE e.src = p.title
                UNION ALL SELECT p.title, 0.0::DOUBLE, p.rank, p.out_degree
            ) x
            GROUP BY x.t
        )
    )
),
final AS (SELECT * FROM iter WHERE iteration = (SELECT max(iteration) FROM iter))
SELECT DISTINCT iteration::INTEGER AS iteration, delta AS l1_delta, dmass AS dangling_mass, delta < 0.001 AS converged
FROM iter WHERE iteration > 0

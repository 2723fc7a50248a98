-- distinct positions, their first title (decoded) and their raw link targets
WITH pos AS (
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
)
SELECT o.title, coalesce(m.has_markup, false) AS has_link_markup
FROM outdeg o LEFT JOIN (SELECT title, bool_or(len(raw_targets) > 0) AS has_markup FROM titled GROUP BY title) m
  ON m.title = o.title
WHERE o.out_degree = 0

-- one row per revision; winners among revisions with an event time
WITH revs AS (SELECT DISTINCT ON (rev_id) * FROM page_updates),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY event_ts DESC, rev_id DESC) AS k
    FROM revs WHERE event_ts IS NOT NULL
),
winners AS (SELECT * FROM ranked WHERE k = 1),
dump_pages AS (
    SELECT DISTINCT shard, byte_offset, line, replace(replace(replace(replace(replace(
           regexp_extract(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1),
           '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '"'), '&apos;', '''') AS title
    FROM dump_lines
)
SELECT title, line, NULL::BIGINT AS rev_id, 'dump' AS source FROM dump_pages
WHERE title <> '' AND title NOT IN (SELECT page_title FROM winners)
UNION ALL
SELECT page_title AS title, line, rev_id, 'feed' AS source FROM winners WHERE action <> 'delete'

-- one row per revision; winners among revisions with an event time
WITH revs AS (SELECT DISTINCT ON (rev_id) * FROM page_updates),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY event_ts DESC, rev_id DESC) AS k
    FROM revs WHERE event_ts IS NOT NULL
),
winners AS (SELECT * FROM ranked WHERE k = 1),
dump_titles AS (
    SELECT title, count(*) AS n FROM (
        SELECT DISTINCT shard, byte_offset, replace(replace(replace(replace(replace(
               regexp_extract(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1),
               '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '"'), '&apos;', '''') AS title
        FROM dump_lines
    ) WHERE title <> '' GROUP BY title
)
SELECT w.page_title, w.rev_id, w.event_ts, coalesce(d.n, 0)::BIGINT AS dump_lines_removed
FROM winners w LEFT JOIN dump_titles d ON d.title = w.page_title WHERE w.action = 'delete'

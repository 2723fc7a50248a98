-- one row per revision; winners among revisions with an event time
WITH revs AS (SELECT DISTINCT ON (rev_id) * FROM page_updates),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY event_ts DESC, rev_id DESC) AS k
    FROM revs WHERE event_ts IS NOT NULL
),
winners AS (SELECT * FROM ranked WHERE k = 1)
SELECT row_number() OVER (ORDER BY revisions DESC, flatten(list_transform(string_split(page_title, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END))) AS position, page_title, revisions,
       revisions / (SELECT count(*) FROM revs)::DOUBLE AS share
FROM (SELECT page_title, count(*) AS revisions FROM revs GROUP BY page_title)
ORDER BY revisions DESC, flatten(list_transform(string_split(page_title, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)) LIMIT 20

-- revisions and distinct titles per event hour (UTC) and action, every row however late
WITH revs AS (SELECT DISTINCT ON (rev_id) * FROM page_updates WHERE event_ts IS NOT NULL)
SELECT to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS hour_start, action,
       count(*) AS revisions, count(DISTINCT page_title) AS titles
FROM revs GROUP BY ALL

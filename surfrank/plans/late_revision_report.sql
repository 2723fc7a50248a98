-- one row per revision; winners among revisions with an event time
WITH revs AS (SELECT DISTINCT ON (rev_id) * FROM page_updates),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY event_ts DESC, rev_id DESC) AS k
    FROM revs WHERE event_ts IS NOT NULL
),
winners AS (SELECT * FROM ranked WHERE k = 1)
SELECT rev_id, page_title, event_ts, arrival_ts,
  ((epoch_us(arrival_ts) - epoch_us(event_ts)) // 1000000)::BIGINT AS lag_seconds
FROM revs WHERE event_ts IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(event_ts) > 3600000000

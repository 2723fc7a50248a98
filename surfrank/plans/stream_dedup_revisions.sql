-- every revision once, whichever copy
SELECT DISTINCT ON (rev_id) rev_id, page_title, action, event_ts, arrival_ts, line FROM page_updates

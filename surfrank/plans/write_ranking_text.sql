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
SELECT run_name, position, title || chr(9) || (CASE WHEN rank = 0 THEN '0.0' WHEN rank >= 0.001 AND rank < 10000000 THEN CASE WHEN (CASE WHEN contains(rank::VARCHAR, 'e') THEN split_part(rank::VARCHAR, 'e', 2)::INTEGER WHEN split_part(rank::VARCHAR, '.', 1) <> '0' THEN length(split_part(rank::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(rank::VARCHAR, '.', 2)) - length(ltrim(split_part(rank::VARCHAR, '.', 2), '0'))) - 1 END) >= 0 THEN rpad(coalesce(nullif(rtrim(CASE WHEN contains(rank::VARCHAR, 'e') THEN replace(split_part(rank::VARCHAR, 'e', 1), '.', '') ELSE ltrim(replace(rank::VARCHAR, '.', ''), '0') END, '0'), ''), '0'), ((CASE WHEN contains(rank::VARCHAR, 'e') THEN split_part(rank::VARCHAR, 'e', 2)::INTEGER WHEN split_part(rank::VARCHAR, '.', 1) <> '0' THEN length(split_part(rank::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(rank::VARCHAR, '.', 2)) - length(ltrim(split_part(rank::VARCHAR, '.', 2), '0'))) - 1 END) + 1)::INTEGER, '0') || '.' || CASE WHEN length(coalesce(nullif(rtrim(CASE WHEN contains(rank::VARCHAR, 'e') THEN replace(split_part(rank::VARCHAR, 'e', 1), '.', '') ELSE ltrim(replace(rank::VARCHAR, '.', ''), '0') END, '0'), ''), '0')) > (CASE WHEN contains(rank::VARCHAR, 'e') THEN split_part(rank::VARCHAR, 'e', 2)::INTEGER WHEN split_part(rank::VARCHAR, '.', 1) <> '0' THEN length(split_part(rank::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(rank::VARCHAR, '.', 2)) - length(ltrim(split_part(rank::VARCHAR, '.', 2), '0'))) - 1 END) + 1 THEN substr(coalesce(nullif(rtrim(CASE WHEN contains(rank::VARCHAR, 'e') THEN replace(split_part(rank::VARCHAR, 'e', 1), '.', '') ELSE ltrim(replace(rank::VARCHAR, '.', ''), '0') END, '0'), ''), '0'), (CASE WHEN contains(rank::VARCHAR, 'e') THEN split_part(rank::VARCHAR, 'e', 2)::INTEGER WHEN split_part(rank::VARCHAR, '.', 1) <> '0' THEN length(split_part(rank::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(rank::VARCHAR, '.', 2)) - length(ltrim(split_part(rank::VARCHAR, '.', 2), '0'))) - 1 END) + 2) ELSE '0' END ELSE '0.' || repeat('0', -(CASE WHEN contains(rank::VARCHAR, 'e') THEN split_part(rank::VARCHAR, 'e', 2)::INTEGER WHEN split_part(rank::VARCHAR, '.', 1) <> '0' THEN length(split_part(rank::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(rank::VARCHAR, '.', 2)) - length(ltrim(split_part(rank::VARCHAR, '.', 2), '0'))) - 1 END) - 1) || coalesce(nullif(rtrim(CASE WHEN contains(rank::VARCHAR, 'e') THEN replace(split_part(rank::VARCHAR, 'e', 1), '.', '') ELSE ltrim(replace(rank::VARCHAR, '.', ''), '0') END, '0'), ''), '0') END ELSE substr(coalesce(nullif(rtrim(CASE WHEN contains(rank::VARCHAR, 'e') THEN replace(split_part(rank::VARCHAR, 'e', 1), '.', '') ELSE ltrim(replace(rank::VARCHAR, '.', ''), '0') END, '0'), ''), '0'), 1, 1) || '.' || CASE WHEN length(coalesce(nullif(rtrim(CASE WHEN contains(rank::VARCHAR, 'e') THEN replace(split_part(rank::VARCHAR, 'e', 1), '.', '') ELSE ltrim(replace(rank::VARCHAR, '.', ''), '0') END, '0'), ''), '0')) > 1 THEN substr(coalesce(nullif(rtrim(CASE WHEN contains(rank::VARCHAR, 'e') THEN replace(split_part(rank::VARCHAR, 'e', 1), '.', '') ELSE ltrim(replace(rank::VARCHAR, '.', ''), '0') END, '0'), ''), '0'), 2) ELSE '0' END || 'E' || ((CASE WHEN contains(rank::VARCHAR, 'e') THEN split_part(rank::VARCHAR, 'e', 2)::INTEGER WHEN split_part(rank::VARCHAR, '.', 1) <> '0' THEN length(split_part(rank::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(rank::VARCHAR, '.', 2)) - length(ltrim(split_part(rank::VARCHAR, '.', 2), '0'))) - 1 END))::VARCHAR END) AS line FROM (
    SELECT st.run_name, st.title, st.rank,
       row_number() OVER (PARTITION BY st.run_name ORDER BY st.rank DESC, flatten(list_transform(string_split(st.title, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END))) AS position
FROM st JOIN points p ON p.run_name = st.run_name AND p.snapshot = st.snapshot
)

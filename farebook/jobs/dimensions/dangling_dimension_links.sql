SELECT
    l.source_table,
    l.link,
    l.target_key AS missing_key,
    count(*) AS pointing_keys,
    min(l.member_key) AS example_key
FROM latest_links AS l
ANTI JOIN latest_links AS t ON t.source_table = l.target_table AND t.member_key = l.target_key
WHERE l.target_key IS NOT NULL
GROUP BY ALL

WITH RECURSIVE steps AS (
    SELECT source_table, member_key, target_key FROM latest_links WHERE source_table = target_table
),
superiors AS (
    SELECT * FROM steps
    UNION
    SELECT s.source_table, s.member_key, n.target_key
    FROM superiors AS s
    JOIN steps AS n ON n.source_table = s.source_table AND n.member_key = s.target_key
)
SELECT
    source_table,
    member_key,
    min(target_key) OVER (PARTITION BY source_table, member_key) AS loop_id,
    count(*) OVER (PARTITION BY source_table, target_key) AS stranded_keys
FROM superiors
QUALIFY member_key = target_key

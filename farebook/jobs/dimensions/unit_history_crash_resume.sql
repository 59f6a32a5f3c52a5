SELECT
    snapshot_date,
    (SELECT count(*) FROM unit_history WHERE valid_from = snapshot_date) AS versions_opened,
    (SELECT count(*) FROM unit_history WHERE valid_to = snapshot_date - 1) AS versions_closed,
    1::BIGINT AS ledger_entries
FROM (SELECT DISTINCT snapshot_date FROM clean_units)

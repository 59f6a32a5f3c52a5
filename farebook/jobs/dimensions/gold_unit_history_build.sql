SELECT *
FROM unit_history

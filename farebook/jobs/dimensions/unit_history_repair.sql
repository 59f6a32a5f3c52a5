SELECT *
FROM repaired_versions

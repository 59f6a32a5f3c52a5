SELECT *
FROM anomaly_outcomes

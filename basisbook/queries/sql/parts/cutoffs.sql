-- Noon on each of the last 365 days.
SELECT TIMESTAMP '2025-06-30 12:00:00' - to_days(range::INT) AS cutoff FROM range(365)

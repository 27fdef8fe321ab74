SELECT account_id, date, value FROM $totals_across_builds

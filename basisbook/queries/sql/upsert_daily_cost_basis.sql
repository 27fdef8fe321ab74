SELECT account_id, date, cost_basis FROM $totals_across_builds

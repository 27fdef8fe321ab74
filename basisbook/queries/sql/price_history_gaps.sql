WITH expected AS (
    SELECT symbol,
           unnest(generate_series(min(date), DATE '2025-06-29', INTERVAL 1 DAY))::DATE AS date
    FROM price_history GROUP BY symbol
), missing AS (
    SELECT e.symbol, e.date, h.date AS stored,
           e.date - row_number() OVER (PARTITION BY e.symbol ORDER BY e.date)::INT AS run
    FROM expected e LEFT JOIN price_history h ON h.symbol = e.symbol AND h.date = e.date
    WHERE (price > 0) IS NOT TRUE
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS day_count,
       count(stored) AS stored_rows, gap_end = DATE '2025-06-29' AS ongoing
FROM missing GROUP BY symbol, run

WITH axis AS (FROM $lot_axis WHERE date <= TIMESTAMP '2025-06-30 12:00:00'),
lot_years AS (
    SELECT *, unnest(generate_series(year(date), 2025)) AS tax_year FROM axis WHERE is_lot
), used AS (
    SELECT l.account_id, l.currency, l.date, l.tax_year, l.quantity, l.unit_dollars,
           coalesce(sum(taken) FILTER (year(s.date) < tax_year), 0) AS earlier,
           coalesce(sum(taken) FILTER (year(s.date) = tax_year AND s.is_sale), 0) AS sold,
           coalesce(sum(taken) FILTER (year(s.date) = tax_year AND NOT s.is_sale), 0) AS moved
    FROM lot_years l
    LEFT JOIN axis s ON s.account_id = l.account_id AND s.currency = l.currency
                    AND NOT s.is_lot AND s.low < l.high AND l.low < s.high,
    LATERAL (SELECT least(s.high, l.high) - greatest(s.low, l.low) AS taken)
    GROUP BY ALL
), years AS (
    SELECT account_id, currency, tax_year::INT AS tax_year,
           sum(if(year(date) < tax_year, quantity - earlier, 0)::DOUBLE * unit_dollars) AS opening_cost,
           sum(if(year(date) = tax_year, quantity, 0)::DOUBLE * unit_dollars) AS acquired_cost,
           sum(sold::DOUBLE * unit_dollars) AS sold_cost,
           sum(moved::DOUBLE * unit_dollars) AS transferred_cost,
           sum(quantity - earlier - sold - moved)::DOUBLE AS closing_quantity,
           sum((quantity - earlier - sold - moved)::DOUBLE * unit_dollars) AS closing_cost
    FROM used WHERE quantity > earlier
    GROUP BY ALL
)
SELECT years.*, closing_quantity * price::DOUBLE AS closing_value,
       closing_value - closing_cost AS unrealized_gain
FROM years LEFT JOIN $daily_prices p
  ON p.symbol = lower(currency) AND price > 0
 AND p.date = least(make_date(tax_year, 12, 31), DATE '2025-06-30')

-- Kaplan-Meier estimate of the share of customers still waiting to buy again, per market.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
w AS (
  SELECT billing_country, lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS next, invoice_date
  FROM ci WHERE invoice_date <= TIMESTAMP '2020-12-30'
),
d AS (SELECT billing_country, next IS NOT NULL AS ended, date_diff('day', invoice_date::DATE, coalesce(next, TIMESTAMP '2020-12-30')::DATE) AS days FROM w),
r AS (SELECT billing_country, days, count(*) AS returned FROM d WHERE ended GROUP BY ALL),
k AS (
  SELECT r.billing_country, r.days, r.returned, count(*) AS at_risk
  FROM r JOIN d ON d.billing_country IS NOT DISTINCT FROM r.billing_country AND d.days >= r.days GROUP BY ALL
)
SELECT billing_country, days AS waiting_days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY billing_country ORDER BY days) AS share_waiting
FROM k

-- Each time that 180 full days without a purchase are over for a customer, as known by then.
WITH known AS (SELECT customer_id, loaded_at, max(invoice_date) AS bought FROM invoice GROUP BY ALL),
states AS (
  SELECT customer_id, loaded_at, max(bought) OVER w AS last_purchase_date, lead(loaded_at) OVER w AS until
  FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
),
dated AS (SELECT *, last_purchase_date::DATE + INTERVAL 181 DAY AS lapse FROM states),
alerts AS (
  SELECT *, greatest(loaded_at, lapse) AS alert_at,
         lapse <= loaded_at AND coalesce(lag(lapse) OVER (PARTITION BY customer_id ORDER BY loaded_at) < loaded_at, false) AS lapsed_already
  FROM dated
)
SELECT customer_id, last_purchase_date, alert_at
FROM alerts
WHERE NOT lapsed_already AND alert_at < coalesce(until, 'infinity'::TIMESTAMP) AND alert_at <= (SELECT max(loaded_at) FROM invoice)

-- Days whose revenue is more than 8 spreads from the median of the same weekday in the 25 weeks before.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
sales AS (SELECT billing_country AS c, invoice_date::DATE AS day, sum(coalesce(total, 0)) AS v FROM ci GROUP BY ALL),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM sales), (SELECT max(day) FROM sales), INTERVAL 1 DAY))::DATE AS day),
daily AS (
  SELECT m.c, days.day, coalesce(s.v, 0) AS v
  FROM (SELECT DISTINCT c FROM sales) AS m CROSS JOIN days LEFT JOIN sales AS s ON s.c IS NOT DISTINCT FROM m.c AND s.day = days.day
),
past AS (
  SELECT a.c, a.day, a.v, b.v AS w, quantile_disc(b.v, 0.5) OVER (PARTITION BY a.c, a.day) AS expected
  FROM daily AS a JOIN daily AS b ON b.c IS NOT DISTINCT FROM a.c AND b.day < a.day AND b.day >= a.day - 175 AND dayofweek(b.day) = dayofweek(a.day)
),
judged AS (
  SELECT c, day, v, expected, quantile_disc(abs(w - expected), 0.5) AS spread FROM past GROUP BY c, day, v, expected HAVING count(*) = 25
)
SELECT c AS billing_country, day, v AS revenue, expected, spread FROM judged WHERE spread > 0 AND abs(v - expected) > 8 * spread

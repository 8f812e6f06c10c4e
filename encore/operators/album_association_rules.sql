-- Support, confidence and lift of album pairs on at least ten invoices.
WITH cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
n AS (SELECT count(DISTINCT invoice_id) AS n FROM cl),
x AS (SELECT DISTINCT l.invoice_id, t.album_id FROM cl AS l JOIN track AS t ON t.track_id = l.track_id
      WHERE t.album_id IS NOT NULL),
h AS (SELECT album_id, count(*) AS holding FROM x GROUP BY album_id),
p AS (SELECT a.album_id AS antecedent_album_id, b.album_id AS consequent_album_id, count(*) AS together_invoices
      FROM x AS a JOIN x AS b ON a.invoice_id = b.invoice_id AND a.album_id <> b.album_id GROUP BY 1, 2
      HAVING count(*) >= 10)
SELECT p.antecedent_album_id, p.consequent_album_id, p.together_invoices,
       p.together_invoices / n.n AS support,
       p.together_invoices / ha.holding AS confidence,
       (p.together_invoices / ha.holding) / (hc.holding / n.n) AS lift
FROM p CROSS JOIN n JOIN h AS ha ON ha.album_id = p.antecedent_album_id JOIN h AS hc ON hc.album_id = p.consequent_album_id

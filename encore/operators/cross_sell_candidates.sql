-- For each album, the five albums most often on the same invoice.
WITH cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
x AS (SELECT DISTINCT l.invoice_id, t.album_id FROM cl AS l JOIN track AS t ON t.track_id = l.track_id
      WHERE t.album_id IS NOT NULL),
p AS (SELECT a.album_id, b.album_id AS other_album_id, count(*) AS together_invoices
      FROM x AS a JOIN x AS b ON a.invoice_id = b.invoice_id AND a.album_id <> b.album_id GROUP BY 1, 2)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY together_invoices DESC, other_album_id)
               AS rnk FROM p) WHERE rnk <= 5

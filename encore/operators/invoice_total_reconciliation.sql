-- Current invoices whose total is missing or differs from the sum of their current lines.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
lt AS (SELECT invoice_id, coalesce(sum(unit_price * quantity), 0) AS line_total, count(*) AS n_lines FROM cl GROUP BY invoice_id)
SELECT i.invoice_id, i.customer_id, i.total AS header_total, coalesce(lt.line_total, 0) AS line_total,
       coalesce(lt.n_lines, 0) AS n_lines, i.total - coalesce(lt.line_total, 0) AS difference
FROM ci AS i LEFT JOIN lt ON lt.invoice_id = i.invoice_id
WHERE i.total IS NULL OR i.total <> coalesce(lt.line_total, 0)

-- The newest delivered row of every invoice line.
WITH cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1)
SELECT * FROM cl

-- The newest delivered row of every invoice.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)
SELECT * FROM ci

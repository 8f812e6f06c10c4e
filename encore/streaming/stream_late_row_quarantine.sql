-- Every delivered invoice row that arrived more than seven days after its purchase.
SELECT *, (epoch_us(loaded_at) - epoch_us(invoice_date)) / 86400000000.0 AS delay_days
FROM invoice WHERE epoch_us(loaded_at) - epoch_us(invoice_date) > 7 * 86400000000

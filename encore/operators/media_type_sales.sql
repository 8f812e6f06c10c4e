-- Revenue, units and distinct tracks per media type.
WITH cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1)
SELECT m.media_type_id, m.name, sum(l.unit_price * l.quantity) AS revenue, sum(l.quantity) AS units,
       count(DISTINCT l.track_id) AS tracks_sold
FROM cl AS l JOIN track AS t ON t.track_id = l.track_id JOIN media_type AS m ON m.media_type_id = t.media_type_id
GROUP BY m.media_type_id, m.name

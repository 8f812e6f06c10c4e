-- Line revenue shared equally between the composers of each track.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
names AS (
  SELECT track_id, list_distinct(list_filter(list_transform(string_split_regex(composer, '[/,]'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS names
  FROM track WHERE composer IS NOT NULL
),
parts AS (
  SELECT track_id, unnest(names) AS composer, (unit_price * quantity)::DOUBLE / len(names) AS part FROM cl JOIN names USING (track_id)
)
SELECT composer, count(DISTINCT track_id) AS tracks_sold, sum(part) AS revenue FROM parts GROUP BY composer

-- Every spelling of a street name, its uses and the most used spelling of the same street.
WITH ends AS (
  SELECT street_1 AS street FROM road_segments UNION ALL SELECT street_2 FROM road_segments
),
spellings AS (
  SELECT street, count(*) AS uses, lower(trim(nfc_normalize(street), E' \t\r\n')) AS folded
  FROM ends WHERE street IS NOT NULL GROUP BY street
)
SELECT street, uses, first_value(street) OVER (PARTITION BY folded ORDER BY uses DESC, street) AS standard_name
FROM spellings WHERE folded <> ''

WITH texts AS (
  SELECT DISTINCT 'cust_id' AS column_name, cust_id AS raw_text FROM file_drop WHERE cust_id IS NOT NULL
  UNION
  SELECT DISTINCT 'qty', qty FROM file_drop WHERE qty IS NOT NULL
  UNION
  SELECT DISTINCT 'price', price FROM file_drop WHERE price IS NOT NULL
),
parsed AS (
  SELECT column_name, raw_text,
         CASE WHEN column_name = 'cust_id' AND regexp_full_match(trim(raw_text), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(raw_text) AS BIGINT)
              WHEN column_name = 'qty' AND regexp_full_match(trim(raw_text), '[+-]?[0-9]+')
                THEN CAST(TRY_CAST(trim(raw_text) AS INTEGER) AS BIGINT) END AS int_value,
         CASE WHEN column_name = 'price' AND regexp_full_match(trim(raw_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN round(TRY_CAST(regexp_extract(trim(raw_text), '^([+-]?[0-9]*(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) END AS p
  FROM texts
)
SELECT column_name, raw_text, int_value,
       CASE WHEN abs(p) < 100000000 THEN CAST(p AS DECIMAL(10,2)) END AS decimal_value
FROM parsed

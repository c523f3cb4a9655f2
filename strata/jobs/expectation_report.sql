-- Each customer file against five expectations; rows with a null in a tested column do not count.
WITH tested AS (
  SELECT file_id, C_CUSTOMER_ID AS k,
         regexp_full_match(C_CUSTOMER_ID, 'CU[0-9]{12}') AS key_format,
         count(*) OVER (PARTITION BY file_id, C_CUSTOMER_ID) = 1 AS key_unique,
         C_PREFERRED_CUST_FLAG IN ('Y', 'N') AS flag_known,
         CASE WHEN C_BIRTH_YEAR IS NOT NULL AND C_BIRTH_MONTH IS NOT NULL AND C_BIRTH_DAY IS NOT NULL
              THEN C_BIRTH_YEAR BETWEEN 1 AND 9999
               AND TRY_CAST(lpad(CAST(C_BIRTH_YEAR AS VARCHAR), 4, '0') || '-' || C_BIRTH_MONTH || '-' || C_BIRTH_DAY AS DATE) IS NOT NULL
         END AS birth_date_real,
         NOT isnan(C_ACCTBAL) AS balance_number
  FROM customer_records
), each AS (
  SELECT file_id, e.name AS expectation, e.ok
  FROM tested, LATERAL (SELECT unnest([
    {'name': 'key_format', 'ok': key_format},
    {'name': 'key_unique', 'ok': CASE WHEN k IS NOT NULL THEN key_unique END},
    {'name': 'flag_known', 'ok': flag_known},
    {'name': 'birth_date_real', 'ok': birth_date_real},
    {'name': 'balance_number', 'ok': balance_number}]) AS e)
), names AS (
  SELECT unnest(['key_format', 'key_unique', 'flag_known', 'birth_date_real', 'balance_number']) AS expectation
)
SELECT f.file_id, n.expectation,
       count(e.ok) AS checked,
       count(*) FILTER (NOT e.ok) AS unexpected,
       count(*) FILTER (NOT e.ok) = 0 AS passed
FROM (SELECT file_id FROM delivery_files WHERE feed = 'customer') f
CROSS JOIN names n
LEFT JOIN each e ON e.file_id = f.file_id AND e.expectation = n.expectation
GROUP BY f.file_id, n.expectation

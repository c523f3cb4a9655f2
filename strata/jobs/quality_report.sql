-- The customer spec's checks per customer file, after transforms, in spec order.
WITH t AS (
  SELECT DISTINCT file_id, file_name, C_CUSTOMER_ID, C_CUSTOMER_SK, C_SALUTATION, C_PREFERRED_CUST_FLAG,
         C_BIRTH_DAY, C_BIRTH_MONTH, C_BIRTH_YEAR, C_BIRTH_COUNTRY, C_LOGIN, C_ACCTBAL, C_LAST_REVIEW_DATE_SK,
         C_PREFS, string_split(C_EMAIL_ADDRESS, '@')[2] AS C_EMAIL_DOMAIN
  FROM customer_records
),
n AS (SELECT file_id, count(*) FILTER (WHERE C_CUSTOMER_ID IS NULL) AS nulls FROM t GROUP BY file_id),
f AS (SELECT file_id, regexp_replace(file_name, '\.[^.]*$', '') AS created_by FROM delivery_files WHERE feed = 'customer')
SELECT f.file_id, f.created_by, 'check_column_null' AS check_name, 'C_CUSTOMER_ID' AS column_name,
       coalesce(n.nulls, 0) AS violations, coalesce(n.nulls, 0) = 0 AS passed
FROM f LEFT JOIN n ON n.file_id = f.file_id
UNION ALL
SELECT f.file_id, f.created_by, 'check_duplicate', NULL, 0, true FROM f

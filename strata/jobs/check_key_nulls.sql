-- Per customer file: rows without a key after the spec's transforms.
WITH t AS (
  SELECT DISTINCT file_id, file_name, C_CUSTOMER_ID, C_CUSTOMER_SK, C_SALUTATION, C_PREFERRED_CUST_FLAG,
         C_BIRTH_DAY, C_BIRTH_MONTH, C_BIRTH_YEAR, C_BIRTH_COUNTRY, C_LOGIN, C_ACCTBAL, C_LAST_REVIEW_DATE_SK,
         C_PREFS, string_split(C_EMAIL_ADDRESS, '@')[2] AS C_EMAIL_DOMAIN
  FROM customer_records
)
SELECT f.file_id, coalesce(n.null_keys, 0) AS null_keys, coalesce(n.null_keys, 0) = 0 AS passed
FROM delivery_files f
LEFT JOIN (SELECT file_id, count(*) FILTER (WHERE C_CUSTOMER_ID IS NULL) AS null_keys FROM t GROUP BY file_id) n
  ON n.file_id = f.file_id
WHERE f.feed = 'customer'

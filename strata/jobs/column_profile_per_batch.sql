-- Per delivered file and source column: rows, nulls, blanks, NaN, distinct non-null values, longest text.
WITH cells AS (
  SELECT file_id, c.name AS column_name, c.is_str, c.is_float, c.v AS value, c.len
  FROM customer_records,
  LATERAL (SELECT unnest([
    {'name': 'C_CUSTOMER_ID', 'is_str': true, 'is_float': false, 'v': C_CUSTOMER_ID, 'len': length(C_CUSTOMER_ID)},
    {'name': 'C_CUSTOMER_SK', 'is_str': false, 'is_float': false, 'v': CAST(C_CUSTOMER_SK AS VARCHAR), 'len': NULL},
    {'name': 'C_SALUTATION', 'is_str': true, 'is_float': false, 'v': C_SALUTATION, 'len': length(C_SALUTATION)},
    {'name': 'C_FIRST_NAME', 'is_str': true, 'is_float': false, 'v': C_FIRST_NAME, 'len': length(C_FIRST_NAME)},
    {'name': 'C_LAST_NAME', 'is_str': true, 'is_float': false, 'v': C_LAST_NAME, 'len': length(C_LAST_NAME)},
    {'name': 'C_EMAIL_ADDRESS', 'is_str': true, 'is_float': false, 'v': C_EMAIL_ADDRESS, 'len': length(C_EMAIL_ADDRESS)},
    {'name': 'C_PREFERRED_CUST_FLAG', 'is_str': true, 'is_float': false, 'v': C_PREFERRED_CUST_FLAG, 'len': length(C_PREFERRED_CUST_FLAG)},
    {'name': 'C_BIRTH_DAY', 'is_str': false, 'is_float': false, 'v': CAST(C_BIRTH_DAY AS VARCHAR), 'len': NULL},
    {'name': 'C_BIRTH_MONTH', 'is_str': false, 'is_float': false, 'v': CAST(C_BIRTH_MONTH AS VARCHAR), 'len': NULL},
    {'name': 'C_BIRTH_YEAR', 'is_str': false, 'is_float': false, 'v': CAST(C_BIRTH_YEAR AS VARCHAR), 'len': NULL},
    {'name': 'C_BIRTH_COUNTRY', 'is_str': true, 'is_float': false, 'v': C_BIRTH_COUNTRY, 'len': length(C_BIRTH_COUNTRY)},
    {'name': 'C_LOGIN', 'is_str': true, 'is_float': false, 'v': C_LOGIN, 'len': length(C_LOGIN)},
    {'name': 'C_ACCTBAL', 'is_str': false, 'is_float': true, 'v': CASE WHEN isnan(C_ACCTBAL) THEN 'NaN' ELSE CAST(C_ACCTBAL + 0.0 AS VARCHAR) END, 'len': NULL},
    {'name': 'C_LAST_REVIEW_DATE_SK', 'is_str': false, 'is_float': false, 'v': CAST(C_LAST_REVIEW_DATE_SK AS VARCHAR), 'len': NULL},
    {'name': 'C_PREFS', 'is_str': false, 'is_float': false, 'v': CAST(to_json(C_PREFS) AS VARCHAR), 'len': NULL}
  ]) AS c)
)
SELECT file_id, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE is_str AND value = '') AS blanks,
       count(*) FILTER (WHERE is_float AND value = 'NaN') AS nans,
       count(DISTINCT value) AS distinct_values,
       CAST(max(len) AS INTEGER) AS max_length
FROM cells GROUP BY file_id, column_name

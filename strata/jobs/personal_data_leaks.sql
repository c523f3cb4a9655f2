-- Rows whose kept columns contain their own name or address, whatever the letter case.
WITH cells AS (
  SELECT file_id, k.column_name, k.kept, p.personal_column, p.value
  FROM customer_records,
  LATERAL (SELECT unnest([
    {'column_name': 'C_CUSTOMER_ID', 'kept': C_CUSTOMER_ID},
    {'column_name': 'C_SALUTATION', 'kept': C_SALUTATION},
    {'column_name': 'C_PREFERRED_CUST_FLAG', 'kept': C_PREFERRED_CUST_FLAG},
    {'column_name': 'C_BIRTH_COUNTRY', 'kept': C_BIRTH_COUNTRY},
    {'column_name': 'C_LOGIN', 'kept': C_LOGIN},
    {'column_name': 'C_EMAIL_DOMAIN', 'kept': string_split(C_EMAIL_ADDRESS, '@')[2]},
    {'column_name': 'C_PREFS.channel', 'kept': C_PREFS.channel},
    {'column_name': 'C_PREFS.locale', 'kept': C_PREFS.locale}], recursive := true)) k,
  LATERAL (SELECT unnest([
    {'personal_column': 'C_FIRST_NAME', 'value': C_FIRST_NAME},
    {'personal_column': 'C_LAST_NAME', 'value': C_LAST_NAME},
    {'personal_column': 'C_EMAIL_ADDRESS', 'value': C_EMAIL_ADDRESS}], recursive := true)) p
)
SELECT file_id, column_name, personal_column, count(*) AS leaking_rows
FROM cells
WHERE trim(value, ' ') <> '' AND contains(lower(kept), lower(trim(value, ' ')))
GROUP BY ALL

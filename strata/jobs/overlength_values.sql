-- (row, string column) pairs holding more than 1,000 characters.
SELECT file_id, C_CUSTOMER_ID, column_name, CAST(len AS INTEGER) AS length FROM (
  SELECT file_id, C_CUSTOMER_ID,
         unnest([{'c': 'file_name', 'l': length(file_name)}, {'c': 'C_CUSTOMER_ID', 'l': length(C_CUSTOMER_ID)},
                 {'c': 'C_SALUTATION', 'l': length(C_SALUTATION)}, {'c': 'C_FIRST_NAME', 'l': length(C_FIRST_NAME)},
                 {'c': 'C_LAST_NAME', 'l': length(C_LAST_NAME)}, {'c': 'C_EMAIL_ADDRESS', 'l': length(C_EMAIL_ADDRESS)},
                 {'c': 'C_PREFERRED_CUST_FLAG', 'l': length(C_PREFERRED_CUST_FLAG)},
                 {'c': 'C_BIRTH_COUNTRY', 'l': length(C_BIRTH_COUNTRY)}, {'c': 'C_LOGIN', 'l': length(C_LOGIN)}]) AS e
  FROM customer_records
) t(file_id, C_CUSTOMER_ID, e), LATERAL (SELECT e.c AS column_name, e.l AS len)
WHERE len > 1000

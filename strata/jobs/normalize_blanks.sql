-- Empty text becomes null in every top-level string column.
SELECT file_id, nullif(file_name, '') AS file_name, nullif(C_CUSTOMER_ID, '') AS C_CUSTOMER_ID, C_CUSTOMER_SK,
       nullif(C_SALUTATION, '') AS C_SALUTATION, nullif(C_FIRST_NAME, '') AS C_FIRST_NAME,
       nullif(C_LAST_NAME, '') AS C_LAST_NAME, nullif(C_EMAIL_ADDRESS, '') AS C_EMAIL_ADDRESS,
       nullif(C_PREFERRED_CUST_FLAG, '') AS C_PREFERRED_CUST_FLAG, C_BIRTH_DAY, C_BIRTH_MONTH, C_BIRTH_YEAR,
       nullif(C_BIRTH_COUNTRY, '') AS C_BIRTH_COUNTRY, nullif(C_LOGIN, '') AS C_LOGIN, C_ACCTBAL,
       C_LAST_REVIEW_DATE_SK, C_PREFS
FROM customer_records

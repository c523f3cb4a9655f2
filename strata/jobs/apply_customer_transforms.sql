-- The customer spec's transforms: email domain, drop personal data, distinct per file.
SELECT DISTINCT file_id, file_name, C_CUSTOMER_ID, C_CUSTOMER_SK, C_SALUTATION, C_PREFERRED_CUST_FLAG,
       C_BIRTH_DAY, C_BIRTH_MONTH, C_BIRTH_YEAR, C_BIRTH_COUNTRY, C_LOGIN, C_ACCTBAL, C_LAST_REVIEW_DATE_SK,
       C_PREFS, string_split(C_EMAIL_ADDRESS, '@')[2] AS C_EMAIL_DOMAIN
FROM customer_records

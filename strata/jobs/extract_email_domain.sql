-- Second '@'-separated token of every delivered address.
SELECT file_id, C_CUSTOMER_ID, C_EMAIL_ADDRESS, string_split(C_EMAIL_ADDRESS, '@')[2] AS C_EMAIL_DOMAIN
FROM customer_records

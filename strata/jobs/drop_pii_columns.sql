-- Every delivered record without the personal-data columns.
SELECT * EXCLUDE (C_FIRST_NAME, C_LAST_NAME, C_EMAIL_ADDRESS) FROM customer_records

-- Distinct records within each delivered file.
SELECT DISTINCT * FROM customer_records

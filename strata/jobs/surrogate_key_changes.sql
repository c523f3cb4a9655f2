-- Business keys delivered with two or more distinct surrogate keys.
SELECT C_CUSTOMER_ID AS c_customer_id, list_sort(list(DISTINCT C_CUSTOMER_SK)) AS sks, count(DISTINCT file_id) AS files
FROM customer_records
WHERE C_CUSTOMER_ID IS NOT NULL AND C_CUSTOMER_SK IS NOT NULL
GROUP BY C_CUSTOMER_ID
HAVING count(DISTINCT C_CUSTOMER_SK) >= 2

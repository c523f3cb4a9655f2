-- Twenty keys with most stored versions; ties by key.
SELECT CAST(row_number() OVER (ORDER BY versions DESC, c_customer_id) AS INTEGER) AS rank, c_customer_id, versions
FROM (SELECT c_customer_id, count(*) AS versions FROM customer_history
      WHERE c_customer_id IS NOT NULL GROUP BY c_customer_id)
ORDER BY versions DESC, c_customer_id
LIMIT 20

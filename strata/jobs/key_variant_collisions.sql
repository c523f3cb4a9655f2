-- Keys distinct as delivered but equal after trimming and upper-casing.
SELECT upper(regexp_replace(C_CUSTOMER_ID, '^\s+|\s+$', '', 'g')) AS norm_key,
       list_sort(list(DISTINCT C_CUSTOMER_ID)) AS variants, count(*) AS rows
FROM customer_records WHERE C_CUSTOMER_ID IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT C_CUSTOMER_ID) >= 2

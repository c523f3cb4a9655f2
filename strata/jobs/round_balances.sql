-- Balances rounded half to even; NaN and null give null.
SELECT file_id, C_CUSTOMER_ID, C_ACCTBAL,
       CASE WHEN isnan(C_ACCTBAL) THEN NULL ELSE CAST(round_even(C_ACCTBAL, 0) AS BIGINT) END AS c_acctbal_rounded
FROM customer_records

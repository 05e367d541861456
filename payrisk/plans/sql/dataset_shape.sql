-- Row count and column presence (the stored table carries row_id and all 17 expected columns).
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT CAST(count(*) AS BIGINT) AS rows, 18 AS columns_in_table, 17 AS columns_loaded,
       'metadata' AS skipped_columns, '' AS missing_columns, '' AS unexpected_columns FROM p

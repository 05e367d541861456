-- Surplus repeated rows over the 16 loaded columns, and without step.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT step, type, amount, category, nameOrig, nameDest, oldbalanceOrg, newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, fraud_probability, hour, day_of_week, day_of_month, month FROM p)) AS BIGINT) AS duplicate_rows_all_loaded_columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT type, amount, category, nameOrig, nameDest, oldbalanceOrg, newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, fraud_probability, hour, day_of_week, day_of_month, month FROM p)) AS BIGINT) AS duplicate_rows_ignoring_step
FROM p

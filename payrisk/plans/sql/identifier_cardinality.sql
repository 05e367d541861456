-- Distinct originating and destination accounts.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT 'nameOrig' AS column_name, CAST(count(DISTINCT nameOrig) AS BIGINT) AS distinct_values,
       round(count(DISTINCT nameOrig) / count(*), 6) AS distinct_ratio FROM p
UNION ALL
SELECT 'nameDest', CAST(count(DISTINCT nameDest) AS BIGINT), round(count(DISTINCT nameDest) / count(*), 6) FROM p

-- Proxy label isFraud against the target, zero-filled.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
),
c AS (SELECT * FROM p WHERE isFraud IS NOT NULL AND isMoneyLaundering IS NOT NULL)
SELECT f.isFraud, CAST(count(c.row_id) FILTER (WHERE c.isMoneyLaundering = 0) AS BIGINT) AS target_0,
       CAST(count(c.row_id) FILTER (WHERE c.isMoneyLaundering = 1) AS BIGINT) AS target_1
FROM (VALUES (0), (1)) f(isFraud) LEFT JOIN c ON c.isFraud = f.isFraud GROUP BY f.isFraud

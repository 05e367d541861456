-- Missing share of fraud_probability and its mean per class.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT CAST(count(*) FILTER (WHERE fraud_probability IS NULL) AS BIGINT) AS missing_count,
       round(100.0 * count(*) FILTER (WHERE fraud_probability IS NULL) / count(*), 4) AS missing_percent,
       avg(fraud_probability) FILTER (WHERE isMoneyLaundering = 1) AS mean_when_positive,
       avg(fraud_probability) FILTER (WHERE isMoneyLaundering = 0) AS mean_when_negative
FROM p

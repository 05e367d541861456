-- Categories ranked by positive rate.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
),
g AS (
    SELECT category, CAST(count(*) AS BIGINT) AS transactions,
           CAST(count(*) FILTER (WHERE isMoneyLaundering = 1) AS BIGINT) AS laundering_positive,
           count(*) FILTER (WHERE isMoneyLaundering = 1) / count(*) AS positive_rate
    FROM p WHERE category IS NOT NULL AND isMoneyLaundering IS NOT NULL GROUP BY category
)
SELECT *, CAST(rank() OVER (ORDER BY positive_rate DESC) AS INTEGER) AS rate_rank FROM g

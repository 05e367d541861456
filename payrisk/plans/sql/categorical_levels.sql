-- Every level of type and category with count, share and positive rate.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
),
long AS (SELECT 'type' AS column_name, type AS level, isMoneyLaundering AS y FROM p
         UNION ALL SELECT 'category', category, isMoneyLaundering FROM p),
n AS (SELECT count(*) AS n FROM p)
SELECT column_name, level, CAST(count(*) AS BIGINT) AS count, round(100.0 * count(*) / any_value(n.n), 4) AS percent_of_rows,
       round(CASE WHEN count(y) > 0 THEN count(*) FILTER (WHERE y = 1) / count(y) END, 6) AS laundering_positive_rate
FROM long, n WHERE level IS NOT NULL GROUP BY column_name, level

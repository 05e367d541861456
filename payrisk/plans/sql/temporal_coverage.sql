-- Step, hour, month and weekday coverage.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT CAST(min(step) AS INTEGER) AS step_min, CAST(max(step) AS INTEGER) AS step_max,
       CAST(count(DISTINCT step) AS BIGINT) AS unique_steps,
       CAST(min(hour) AS INTEGER) AS hour_min, CAST(max(hour) AS INTEGER) AS hour_max,
       (SELECT string_agg(CAST(m AS VARCHAR), ', ' ORDER BY m) FROM (SELECT DISTINCT month AS m FROM p WHERE month IS NOT NULL)) AS months_present,
       (SELECT string_agg(CAST(d AS VARCHAR), ', ' ORDER BY d) FROM (SELECT DISTINCT day_of_week AS d FROM p WHERE day_of_week IS NOT NULL)) AS day_of_week_present
FROM p

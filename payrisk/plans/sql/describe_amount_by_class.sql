-- Amount distribution per target class, percentiles by linear interpolation.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT CAST(isMoneyLaundering AS INTEGER) AS label, CAST(count(amount) AS BIGINT) AS count, avg(amount) AS mean,
       stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75,
       quantile_cont(amount, 0.95) AS p95, quantile_cont(amount, 0.99) AS p99, max(amount) AS max
FROM p WHERE isMoneyLaundering IS NOT NULL AND amount IS NOT NULL GROUP BY isMoneyLaundering

-- Exact per-column profile of the payments table (row identity excluded).
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT * FROM (
SELECT 'step', 'int', CAST(count(*) FILTER (WHERE step IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE step IS NULL) / count(*), 6), CAST(count(DISTINCT step) AS BIGINT), CAST(min(step) AS DOUBLE), CAST(max(step) AS DOUBLE), avg(step), median(CAST(step AS DOUBLE)), stddev_samp(step) FROM p
UNION ALL
SELECT 'type', 'string', CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE type IS NULL) / count(*), 6), CAST(count(DISTINCT type) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p
UNION ALL
SELECT 'amount', 'double', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE amount IS NULL) / count(*), 6), CAST(count(DISTINCT amount) AS BIGINT), CAST(min(amount) AS DOUBLE), CAST(max(amount) AS DOUBLE), avg(amount), median(CAST(amount AS DOUBLE)), stddev_samp(amount) FROM p
UNION ALL
SELECT 'category', 'string', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE category IS NULL) / count(*), 6), CAST(count(DISTINCT category) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p
UNION ALL
SELECT 'nameOrig', 'string', CAST(count(*) FILTER (WHERE nameOrig IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE nameOrig IS NULL) / count(*), 6), CAST(count(DISTINCT nameOrig) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p
UNION ALL
SELECT 'nameDest', 'string', CAST(count(*) FILTER (WHERE nameDest IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE nameDest IS NULL) / count(*), 6), CAST(count(DISTINCT nameDest) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p
UNION ALL
SELECT 'oldbalanceOrg', 'double', CAST(count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE oldbalanceOrg IS NULL) / count(*), 6), CAST(count(DISTINCT oldbalanceOrg) AS BIGINT), CAST(min(oldbalanceOrg) AS DOUBLE), CAST(max(oldbalanceOrg) AS DOUBLE), avg(oldbalanceOrg), median(CAST(oldbalanceOrg AS DOUBLE)), stddev_samp(oldbalanceOrg) FROM p
UNION ALL
SELECT 'newbalanceOrig', 'double', CAST(count(*) FILTER (WHERE newbalanceOrig IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE newbalanceOrig IS NULL) / count(*), 6), CAST(count(DISTINCT newbalanceOrig) AS BIGINT), CAST(min(newbalanceOrig) AS DOUBLE), CAST(max(newbalanceOrig) AS DOUBLE), avg(newbalanceOrig), median(CAST(newbalanceOrig AS DOUBLE)), stddev_samp(newbalanceOrig) FROM p
UNION ALL
SELECT 'isFraud', 'int', CAST(count(*) FILTER (WHERE isFraud IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE isFraud IS NULL) / count(*), 6), CAST(count(DISTINCT isFraud) AS BIGINT), CAST(min(isFraud) AS DOUBLE), CAST(max(isFraud) AS DOUBLE), avg(isFraud), median(CAST(isFraud AS DOUBLE)), stddev_samp(isFraud) FROM p
UNION ALL
SELECT 'isMoneyLaundering', 'int', CAST(count(*) FILTER (WHERE isMoneyLaundering IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE isMoneyLaundering IS NULL) / count(*), 6), CAST(count(DISTINCT isMoneyLaundering) AS BIGINT), CAST(min(isMoneyLaundering) AS DOUBLE), CAST(max(isMoneyLaundering) AS DOUBLE), avg(isMoneyLaundering), median(CAST(isMoneyLaundering AS DOUBLE)), stddev_samp(isMoneyLaundering) FROM p
UNION ALL
SELECT 'laundering_typology', 'string', CAST(count(*) FILTER (WHERE laundering_typology IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE laundering_typology IS NULL) / count(*), 6), CAST(count(DISTINCT laundering_typology) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p
UNION ALL
SELECT 'metadata', 'string', CAST(count(*) FILTER (WHERE metadata IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE metadata IS NULL) / count(*), 6), CAST(count(DISTINCT metadata) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p
UNION ALL
SELECT 'fraud_probability', 'double', CAST(count(*) FILTER (WHERE fraud_probability IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE fraud_probability IS NULL) / count(*), 6), CAST(count(DISTINCT fraud_probability) AS BIGINT), CAST(min(fraud_probability) AS DOUBLE), CAST(max(fraud_probability) AS DOUBLE), avg(fraud_probability), median(CAST(fraud_probability AS DOUBLE)), stddev_samp(fraud_probability) FROM p
UNION ALL
SELECT 'hour', 'int', CAST(count(*) FILTER (WHERE hour IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE hour IS NULL) / count(*), 6), CAST(count(DISTINCT hour) AS BIGINT), CAST(min(hour) AS DOUBLE), CAST(max(hour) AS DOUBLE), avg(hour), median(CAST(hour AS DOUBLE)), stddev_samp(hour) FROM p
UNION ALL
SELECT 'day_of_week', 'int', CAST(count(*) FILTER (WHERE day_of_week IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE day_of_week IS NULL) / count(*), 6), CAST(count(DISTINCT day_of_week) AS BIGINT), CAST(min(day_of_week) AS DOUBLE), CAST(max(day_of_week) AS DOUBLE), avg(day_of_week), median(CAST(day_of_week AS DOUBLE)), stddev_samp(day_of_week) FROM p
UNION ALL
SELECT 'day_of_month', 'int', CAST(count(*) FILTER (WHERE day_of_month IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE day_of_month IS NULL) / count(*), 6), CAST(count(DISTINCT day_of_month) AS BIGINT), CAST(min(day_of_month) AS DOUBLE), CAST(max(day_of_month) AS DOUBLE), avg(day_of_month), median(CAST(day_of_month AS DOUBLE)), stddev_samp(day_of_month) FROM p
UNION ALL
SELECT 'month', 'int', CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT),
       round(100.0 * count(*) FILTER (WHERE month IS NULL) / count(*), 6), CAST(count(DISTINCT month) AS BIGINT), CAST(min(month) AS DOUBLE), CAST(max(month) AS DOUBLE), avg(month), median(CAST(month AS DOUBLE)), stddev_samp(month) FROM p
) t(column_name, data_type, missing_count, missing_percent, distinct_values, min, max, mean, median, std)

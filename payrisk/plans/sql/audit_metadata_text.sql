-- Trace-text audit on the 200 smallest row ids.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
),
s AS (SELECT metadata FROM p ORDER BY row_id LIMIT 200)
SELECT CAST(count(*) AS BIGINT) AS sampled_rows, CAST(floor(avg(length(metadata))) AS BIGINT) AS mean_characters_per_row,
       CAST(max(length(metadata)) AS BIGINT) AS max_characters_per_row,
       coalesce(bool_or(contains(metadata, 'risk_score')), false) AS contains_risk_score_field,
       coalesce(bool_or(contains(metadata, 'layering')), false) AS contains_layering_field
FROM s

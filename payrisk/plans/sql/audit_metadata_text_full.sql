-- Trace-text audit over every row.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(metadata) AS BIGINT) AS non_null_rows,
       CAST(floor(avg(length(metadata))) AS BIGINT) AS mean_characters_per_row,
       CAST(max(length(metadata)) AS BIGINT) AS max_characters_per_row,
       CAST(count(*) FILTER (WHERE contains(metadata, 'risk_score')) AS BIGINT) AS rows_with_risk_score,
       CAST(count(*) FILTER (WHERE contains(metadata, 'layering')) AS BIGINT) AS rows_with_layering
FROM p

-- Missing values per safe feature after cleaning, with their handling.
WITH p AS (
    SELECT row_id, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category,
           CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
           CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
           hour, day_of_week, day_of_month, month, CAST(isMoneyLaundering AS INTEGER) AS isMoneyLaundering
    FROM payments WHERE isMoneyLaundering IS NOT NULL
),
clean AS (
    SELECT min(row_id) AS row_id, type, amount, category, oldbalanceOrg, newbalanceOrig, hour, day_of_week,
           day_of_month, month, isMoneyLaundering
    FROM p GROUP BY type, amount, category, oldbalanceOrg, newbalanceOrig, hour, day_of_week, day_of_month, month, isMoneyLaundering
)
SELECT 'type' AS feature, CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS missing_count, 'one-hot (missing becomes all zeros)' AS handling FROM clean
UNION ALL
SELECT 'amount' AS feature, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS missing_count, 'median imputation (fitted on train)' AS handling FROM clean
UNION ALL
SELECT 'category' AS feature, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS missing_count, 'one-hot (missing becomes all zeros)' AS handling FROM clean
UNION ALL
SELECT 'oldbalanceOrg' AS feature, CAST(count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS BIGINT) AS missing_count, 'median imputation (fitted on train)' AS handling FROM clean
UNION ALL
SELECT 'newbalanceOrig' AS feature, CAST(count(*) FILTER (WHERE newbalanceOrig IS NULL) AS BIGINT) AS missing_count, 'median imputation (fitted on train)' AS handling FROM clean
UNION ALL
SELECT 'hour' AS feature, CAST(count(*) FILTER (WHERE hour IS NULL) AS BIGINT) AS missing_count, 'median imputation (fitted on train)' AS handling FROM clean
UNION ALL
SELECT 'day_of_week' AS feature, CAST(count(*) FILTER (WHERE day_of_week IS NULL) AS BIGINT) AS missing_count, 'median imputation (fitted on train)' AS handling FROM clean
UNION ALL
SELECT 'day_of_month' AS feature, CAST(count(*) FILTER (WHERE day_of_month IS NULL) AS BIGINT) AS missing_count, 'median imputation (fitted on train)' AS handling FROM clean
UNION ALL
SELECT 'month' AS feature, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS missing_count, 'median imputation (fitted on train)' AS handling FROM clean

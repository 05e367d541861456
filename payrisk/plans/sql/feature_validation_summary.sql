-- Missing and infinite counts of the 20 model inputs after engineering.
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
),
e0 AS (
    SELECT *, oldbalanceOrg - newbalanceOrig AS ch FROM clean
),
eng AS (
    SELECT row_id, type, amount, category, oldbalanceOrg, newbalanceOrig, hour, day_of_week, day_of_month, month,
           isMoneyLaundering,
           CASE WHEN isnan(ch) OR isinf(ch) THEN NULL ELSE ch END AS balance_change_orig,
           CASE WHEN isnan(ch - amount) OR isinf(ch - amount) THEN NULL ELSE ch - amount END AS balance_change_minus_amount,
           CASE WHEN isnan(CASE WHEN oldbalanceOrg > 0 THEN amount / oldbalanceOrg ELSE 0.0 END) OR isinf(CASE WHEN oldbalanceOrg > 0 THEN amount / oldbalanceOrg ELSE 0.0 END) THEN NULL ELSE CASE WHEN oldbalanceOrg > 0 THEN amount / oldbalanceOrg ELSE 0.0 END END AS amount_to_oldbalance_ratio,
           CASE WHEN isnan(CASE WHEN newbalanceOrig > 0 THEN amount / newbalanceOrig ELSE 0.0 END) OR isinf(CASE WHEN newbalanceOrig > 0 THEN amount / newbalanceOrig ELSE 0.0 END) THEN NULL ELSE CASE WHEN newbalanceOrig > 0 THEN amount / newbalanceOrig ELSE 0.0 END END AS amount_to_newbalance_ratio,
           CASE WHEN isnan(CASE WHEN oldbalanceOrg > 0 THEN ch / oldbalanceOrg ELSE 0.0 END) OR isinf(CASE WHEN oldbalanceOrg > 0 THEN ch / oldbalanceOrg ELSE 0.0 END) THEN NULL ELSE CASE WHEN oldbalanceOrg > 0 THEN ch / oldbalanceOrg ELSE 0.0 END END AS balance_change_to_oldbalance_ratio,
           CASE WHEN oldbalanceOrg = 0 THEN 1 ELSE 0 END AS is_zero_oldbalanceOrg,
           CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS is_zero_newbalanceOrig,
           CASE WHEN isnan(ln(1 + CASE WHEN amount < 0 THEN 0.0 ELSE amount END)) OR isinf(ln(1 + CASE WHEN amount < 0 THEN 0.0 ELSE amount END)) THEN NULL ELSE ln(1 + CASE WHEN amount < 0 THEN 0.0 ELSE amount END) END AS log_amount,
           CASE WHEN isnan(ln(1 + CASE WHEN oldbalanceOrg < 0 THEN 0.0 ELSE oldbalanceOrg END)) OR isinf(ln(1 + CASE WHEN oldbalanceOrg < 0 THEN 0.0 ELSE oldbalanceOrg END)) THEN NULL ELSE ln(1 + CASE WHEN oldbalanceOrg < 0 THEN 0.0 ELSE oldbalanceOrg END) END AS log_oldbalanceOrg,
           CASE WHEN isnan(ln(1 + CASE WHEN newbalanceOrig < 0 THEN 0.0 ELSE newbalanceOrig END)) OR isinf(ln(1 + CASE WHEN newbalanceOrig < 0 THEN 0.0 ELSE newbalanceOrig END)) THEN NULL ELSE ln(1 + CASE WHEN newbalanceOrig < 0 THEN 0.0 ELSE newbalanceOrig END) END AS log_newbalanceOrig,
           CASE WHEN isnan(ln(1 + abs(ch))) OR isinf(ln(1 + abs(ch))) THEN NULL ELSE ln(1 + abs(ch)) END AS log_abs_balance_change
    FROM e0
)
SELECT 'type' AS feature, CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE type IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'amount' AS feature, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE amount IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(amount)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'category' AS feature, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE category IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'oldbalanceOrg' AS feature, CAST(count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE oldbalanceOrg IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(oldbalanceOrg)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'newbalanceOrig' AS feature, CAST(count(*) FILTER (WHERE newbalanceOrig IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE newbalanceOrig IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(newbalanceOrig)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'hour' AS feature, CAST(count(*) FILTER (WHERE hour IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE hour IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'day_of_week' AS feature, CAST(count(*) FILTER (WHERE day_of_week IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE day_of_week IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'day_of_month' AS feature, CAST(count(*) FILTER (WHERE day_of_month IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE day_of_month IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'month' AS feature, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE month IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'balance_change_orig' AS feature, CAST(count(*) FILTER (WHERE balance_change_orig IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE balance_change_orig IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(balance_change_orig)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'balance_change_minus_amount' AS feature, CAST(count(*) FILTER (WHERE balance_change_minus_amount IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE balance_change_minus_amount IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(balance_change_minus_amount)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'amount_to_oldbalance_ratio' AS feature, CAST(count(*) FILTER (WHERE amount_to_oldbalance_ratio IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE amount_to_oldbalance_ratio IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(amount_to_oldbalance_ratio)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'amount_to_newbalance_ratio' AS feature, CAST(count(*) FILTER (WHERE amount_to_newbalance_ratio IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE amount_to_newbalance_ratio IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(amount_to_newbalance_ratio)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'balance_change_to_oldbalance_ratio' AS feature, CAST(count(*) FILTER (WHERE balance_change_to_oldbalance_ratio IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE balance_change_to_oldbalance_ratio IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(balance_change_to_oldbalance_ratio)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'is_zero_oldbalanceOrg' AS feature, CAST(count(*) FILTER (WHERE is_zero_oldbalanceOrg IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE is_zero_oldbalanceOrg IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'is_zero_newbalanceOrig' AS feature, CAST(count(*) FILTER (WHERE is_zero_newbalanceOrig IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE is_zero_newbalanceOrig IS NULL) / count(*), 6) AS missing_percent, CAST(0 AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'log_amount' AS feature, CAST(count(*) FILTER (WHERE log_amount IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE log_amount IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(log_amount)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'log_oldbalanceOrg' AS feature, CAST(count(*) FILTER (WHERE log_oldbalanceOrg IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE log_oldbalanceOrg IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(log_oldbalanceOrg)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'log_newbalanceOrig' AS feature, CAST(count(*) FILTER (WHERE log_newbalanceOrig IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE log_newbalanceOrig IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(log_newbalanceOrig)) AS BIGINT) AS infinite_count FROM eng
UNION ALL
SELECT 'log_abs_balance_change' AS feature, CAST(count(*) FILTER (WHERE log_abs_balance_change IS NULL) AS BIGINT) AS missing_count, round(100.0 * count(*) FILTER (WHERE log_abs_balance_change IS NULL) / count(*), 6) AS missing_percent, CAST(count(*) FILTER (WHERE isinf(log_abs_balance_change)) AS BIGINT) AS infinite_count FROM eng

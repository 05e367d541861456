-- Mean and population std of each numeric feature after median imputation.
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
),
med AS (SELECT
    median(CAST(amount AS DOUBLE)) AS m_amount,
    median(CAST(oldbalanceOrg AS DOUBLE)) AS m_oldbalanceOrg,
    median(CAST(newbalanceOrig AS DOUBLE)) AS m_newbalanceOrig,
    median(CAST(hour AS DOUBLE)) AS m_hour,
    median(CAST(day_of_week AS DOUBLE)) AS m_day_of_week,
    median(CAST(day_of_month AS DOUBLE)) AS m_day_of_month,
    median(CAST(month AS DOUBLE)) AS m_month,
    median(CAST(balance_change_orig AS DOUBLE)) AS m_balance_change_orig,
    median(CAST(balance_change_minus_amount AS DOUBLE)) AS m_balance_change_minus_amount,
    median(CAST(amount_to_oldbalance_ratio AS DOUBLE)) AS m_amount_to_oldbalance_ratio,
    median(CAST(amount_to_newbalance_ratio AS DOUBLE)) AS m_amount_to_newbalance_ratio,
    median(CAST(balance_change_to_oldbalance_ratio AS DOUBLE)) AS m_balance_change_to_oldbalance_ratio,
    median(CAST(is_zero_oldbalanceOrg AS DOUBLE)) AS m_is_zero_oldbalanceOrg,
    median(CAST(is_zero_newbalanceOrig AS DOUBLE)) AS m_is_zero_newbalanceOrig,
    median(CAST(log_amount AS DOUBLE)) AS m_log_amount,
    median(CAST(log_oldbalanceOrg AS DOUBLE)) AS m_log_oldbalanceOrg,
    median(CAST(log_newbalanceOrig AS DOUBLE)) AS m_log_newbalanceOrig,
    median(CAST(log_abs_balance_change AS DOUBLE)) AS m_log_abs_balance_change
    FROM eng),
imp AS (SELECT coalesce(CAST(amount AS DOUBLE), m_amount) AS amount, coalesce(CAST(oldbalanceOrg AS DOUBLE), m_oldbalanceOrg) AS oldbalanceOrg, coalesce(CAST(newbalanceOrig AS DOUBLE), m_newbalanceOrig) AS newbalanceOrig, coalesce(CAST(hour AS DOUBLE), m_hour) AS hour, coalesce(CAST(day_of_week AS DOUBLE), m_day_of_week) AS day_of_week, coalesce(CAST(day_of_month AS DOUBLE), m_day_of_month) AS day_of_month, coalesce(CAST(month AS DOUBLE), m_month) AS month, coalesce(CAST(balance_change_orig AS DOUBLE), m_balance_change_orig) AS balance_change_orig, coalesce(CAST(balance_change_minus_amount AS DOUBLE), m_balance_change_minus_amount) AS balance_change_minus_amount, coalesce(CAST(amount_to_oldbalance_ratio AS DOUBLE), m_amount_to_oldbalance_ratio) AS amount_to_oldbalance_ratio, coalesce(CAST(amount_to_newbalance_ratio AS DOUBLE), m_amount_to_newbalance_ratio) AS amount_to_newbalance_ratio, coalesce(CAST(balance_change_to_oldbalance_ratio AS DOUBLE), m_balance_change_to_oldbalance_ratio) AS balance_change_to_oldbalance_ratio, coalesce(CAST(is_zero_oldbalanceOrg AS DOUBLE), m_is_zero_oldbalanceOrg) AS is_zero_oldbalanceOrg, coalesce(CAST(is_zero_newbalanceOrig AS DOUBLE), m_is_zero_newbalanceOrig) AS is_zero_newbalanceOrig, coalesce(CAST(log_amount AS DOUBLE), m_log_amount) AS log_amount, coalesce(CAST(log_oldbalanceOrg AS DOUBLE), m_log_oldbalanceOrg) AS log_oldbalanceOrg, coalesce(CAST(log_newbalanceOrig AS DOUBLE), m_log_newbalanceOrig) AS log_newbalanceOrig, coalesce(CAST(log_abs_balance_change AS DOUBLE), m_log_abs_balance_change) AS log_abs_balance_change FROM eng, med)
SELECT 'amount' AS feature, avg(amount) AS mean, stddev_pop(amount) AS std, CASE WHEN stddev_pop(amount) = 0 THEN 1.0 ELSE stddev_pop(amount) END AS scale FROM imp
UNION ALL
SELECT 'oldbalanceOrg' AS feature, avg(oldbalanceOrg) AS mean, stddev_pop(oldbalanceOrg) AS std, CASE WHEN stddev_pop(oldbalanceOrg) = 0 THEN 1.0 ELSE stddev_pop(oldbalanceOrg) END AS scale FROM imp
UNION ALL
SELECT 'newbalanceOrig' AS feature, avg(newbalanceOrig) AS mean, stddev_pop(newbalanceOrig) AS std, CASE WHEN stddev_pop(newbalanceOrig) = 0 THEN 1.0 ELSE stddev_pop(newbalanceOrig) END AS scale FROM imp
UNION ALL
SELECT 'hour' AS feature, avg(hour) AS mean, stddev_pop(hour) AS std, CASE WHEN stddev_pop(hour) = 0 THEN 1.0 ELSE stddev_pop(hour) END AS scale FROM imp
UNION ALL
SELECT 'day_of_week' AS feature, avg(day_of_week) AS mean, stddev_pop(day_of_week) AS std, CASE WHEN stddev_pop(day_of_week) = 0 THEN 1.0 ELSE stddev_pop(day_of_week) END AS scale FROM imp
UNION ALL
SELECT 'day_of_month' AS feature, avg(day_of_month) AS mean, stddev_pop(day_of_month) AS std, CASE WHEN stddev_pop(day_of_month) = 0 THEN 1.0 ELSE stddev_pop(day_of_month) END AS scale FROM imp
UNION ALL
SELECT 'month' AS feature, avg(month) AS mean, stddev_pop(month) AS std, CASE WHEN stddev_pop(month) = 0 THEN 1.0 ELSE stddev_pop(month) END AS scale FROM imp
UNION ALL
SELECT 'balance_change_orig' AS feature, avg(balance_change_orig) AS mean, stddev_pop(balance_change_orig) AS std, CASE WHEN stddev_pop(balance_change_orig) = 0 THEN 1.0 ELSE stddev_pop(balance_change_orig) END AS scale FROM imp
UNION ALL
SELECT 'balance_change_minus_amount' AS feature, avg(balance_change_minus_amount) AS mean, stddev_pop(balance_change_minus_amount) AS std, CASE WHEN stddev_pop(balance_change_minus_amount) = 0 THEN 1.0 ELSE stddev_pop(balance_change_minus_amount) END AS scale FROM imp
UNION ALL
SELECT 'amount_to_oldbalance_ratio' AS feature, avg(amount_to_oldbalance_ratio) AS mean, stddev_pop(amount_to_oldbalance_ratio) AS std, CASE WHEN stddev_pop(amount_to_oldbalance_ratio) = 0 THEN 1.0 ELSE stddev_pop(amount_to_oldbalance_ratio) END AS scale FROM imp
UNION ALL
SELECT 'amount_to_newbalance_ratio' AS feature, avg(amount_to_newbalance_ratio) AS mean, stddev_pop(amount_to_newbalance_ratio) AS std, CASE WHEN stddev_pop(amount_to_newbalance_ratio) = 0 THEN 1.0 ELSE stddev_pop(amount_to_newbalance_ratio) END AS scale FROM imp
UNION ALL
SELECT 'balance_change_to_oldbalance_ratio' AS feature, avg(balance_change_to_oldbalance_ratio) AS mean, stddev_pop(balance_change_to_oldbalance_ratio) AS std, CASE WHEN stddev_pop(balance_change_to_oldbalance_ratio) = 0 THEN 1.0 ELSE stddev_pop(balance_change_to_oldbalance_ratio) END AS scale FROM imp
UNION ALL
SELECT 'is_zero_oldbalanceOrg' AS feature, avg(is_zero_oldbalanceOrg) AS mean, stddev_pop(is_zero_oldbalanceOrg) AS std, CASE WHEN stddev_pop(is_zero_oldbalanceOrg) = 0 THEN 1.0 ELSE stddev_pop(is_zero_oldbalanceOrg) END AS scale FROM imp
UNION ALL
SELECT 'is_zero_newbalanceOrig' AS feature, avg(is_zero_newbalanceOrig) AS mean, stddev_pop(is_zero_newbalanceOrig) AS std, CASE WHEN stddev_pop(is_zero_newbalanceOrig) = 0 THEN 1.0 ELSE stddev_pop(is_zero_newbalanceOrig) END AS scale FROM imp
UNION ALL
SELECT 'log_amount' AS feature, avg(log_amount) AS mean, stddev_pop(log_amount) AS std, CASE WHEN stddev_pop(log_amount) = 0 THEN 1.0 ELSE stddev_pop(log_amount) END AS scale FROM imp
UNION ALL
SELECT 'log_oldbalanceOrg' AS feature, avg(log_oldbalanceOrg) AS mean, stddev_pop(log_oldbalanceOrg) AS std, CASE WHEN stddev_pop(log_oldbalanceOrg) = 0 THEN 1.0 ELSE stddev_pop(log_oldbalanceOrg) END AS scale FROM imp
UNION ALL
SELECT 'log_newbalanceOrig' AS feature, avg(log_newbalanceOrig) AS mean, stddev_pop(log_newbalanceOrig) AS std, CASE WHEN stddev_pop(log_newbalanceOrig) = 0 THEN 1.0 ELSE stddev_pop(log_newbalanceOrig) END AS scale FROM imp
UNION ALL
SELECT 'log_abs_balance_change' AS feature, avg(log_abs_balance_change) AS mean, stddev_pop(log_abs_balance_change) AS std, CASE WHEN stddev_pop(log_abs_balance_change) = 0 THEN 1.0 ELSE stddev_pop(log_abs_balance_change) END AS scale FROM imp

-- Imputed numeric features then one-hot type and category levels as one array.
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
levels AS (SELECT DISTINCT 'type' AS column_name, type AS level FROM eng WHERE type IS NOT NULL
           UNION SELECT DISTINCT 'category', category FROM eng WHERE category IS NOT NULL),
codes AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE C) - 1 AS INTEGER) AS code FROM levels),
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
onehot AS (
    SELECT e.row_id, list(CASE WHEN c.level = (CASE WHEN c.column_name = 'type' THEN e.type ELSE e.category END) THEN 1.0 ELSE 0.0 END
                          ORDER BY c.column_name DESC, c.code) AS oh
    FROM eng e, codes c GROUP BY e.row_id
)
SELECT e.row_id, e.isMoneyLaundering,
       list_concat([coalesce(CAST(e.amount AS DOUBLE), m_amount), coalesce(CAST(e.oldbalanceOrg AS DOUBLE), m_oldbalanceOrg), coalesce(CAST(e.newbalanceOrig AS DOUBLE), m_newbalanceOrig), coalesce(CAST(e.hour AS DOUBLE), m_hour), coalesce(CAST(e.day_of_week AS DOUBLE), m_day_of_week), coalesce(CAST(e.day_of_month AS DOUBLE), m_day_of_month), coalesce(CAST(e.month AS DOUBLE), m_month), coalesce(CAST(e.balance_change_orig AS DOUBLE), m_balance_change_orig), coalesce(CAST(e.balance_change_minus_amount AS DOUBLE), m_balance_change_minus_amount), coalesce(CAST(e.amount_to_oldbalance_ratio AS DOUBLE), m_amount_to_oldbalance_ratio), coalesce(CAST(e.amount_to_newbalance_ratio AS DOUBLE), m_amount_to_newbalance_ratio), coalesce(CAST(e.balance_change_to_oldbalance_ratio AS DOUBLE), m_balance_change_to_oldbalance_ratio), coalesce(CAST(e.is_zero_oldbalanceOrg AS DOUBLE), m_is_zero_oldbalanceOrg), coalesce(CAST(e.is_zero_newbalanceOrig AS DOUBLE), m_is_zero_newbalanceOrig), coalesce(CAST(e.log_amount AS DOUBLE), m_log_amount), coalesce(CAST(e.log_oldbalanceOrg AS DOUBLE), m_log_oldbalanceOrg), coalesce(CAST(e.log_newbalanceOrig AS DOUBLE), m_log_newbalanceOrig), coalesce(CAST(e.log_abs_balance_change AS DOUBLE), m_log_abs_balance_change)], o.oh) AS features
FROM eng e, med, onehot o WHERE o.row_id = e.row_id

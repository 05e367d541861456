-- Integer codes of type and category levels in code-point order.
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
codes AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE C) - 1 AS INTEGER) AS code FROM levels)
SELECT * FROM codes

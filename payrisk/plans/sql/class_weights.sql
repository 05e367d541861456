-- Balanced and positive-class weights from training class counts.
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
cnt AS (SELECT isMoneyLaundering AS y, count(*) AS n FROM eng GROUP BY isMoneyLaundering),
tot AS (SELECT sum(n) AS nn, (3 * sum(n) + 9) // 10 AS h FROM cnt),
tr0 AS (SELECT y, n, (n * (nn - h)) // nn AS f, (n * (nn - h)) % nn AS r, nn - h AS target FROM cnt, tot),
tr1 AS (SELECT *, target - sum(f) OVER () AS short, row_number() OVER (ORDER BY r DESC, y) AS o FROM tr0),
tr AS (SELECT y, n, f + CASE WHEN o <= short THEN 1 ELSE 0 END AS train_q FROM tr1),
ho AS (SELECT y, n - train_q AS held FROM tr),
htot AS (SELECT sum(held) AS hh, sum(held) - (sum(held) + 1) // 2 AS vt FROM ho),
va0 AS (SELECT y, held, CASE WHEN hh > 0 THEN (held * vt) // hh ELSE 0 END AS f,
               CASE WHEN hh > 0 THEN (held * vt) % hh ELSE 0 END AS r, vt FROM ho, htot),
va1 AS (SELECT *, vt - sum(f) OVER () AS short, row_number() OVER (ORDER BY r DESC, y) AS o FROM va0),
va AS (SELECT y, held, f + CASE WHEN o <= short THEN 1 ELSE 0 END AS val_q FROM va1),
r1 AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.isMoneyLaundering
             ORDER BY md5(concat_ws(':', '42', 'holdout', CAST(e.row_id AS VARCHAR))), e.row_id) AS rk1
    FROM eng e
),
h1 AS (SELECT r1.*, rk1 <= ho.held AS is_held FROM r1 JOIN ho ON ho.y = r1.isMoneyLaundering),
r2 AS (
    SELECT h1.*, row_number() OVER (PARTITION BY isMoneyLaundering
             ORDER BY md5(concat_ws(':', '42', 'validation', CAST(row_id AS VARCHAR))), row_id) AS rk2
    FROM h1 WHERE is_held
),
split AS (
    SELECT h1.* EXCLUDE (rk1, is_held), 'train' AS split FROM h1 WHERE NOT is_held
    UNION ALL
    SELECT r2.* EXCLUDE (rk1, is_held, rk2), CASE WHEN rk2 <= va.val_q THEN 'validation' ELSE 'test' END
    FROM r2 JOIN va ON va.y = r2.isMoneyLaundering
),
train AS (SELECT * FROM split WHERE split = 'train'),
c AS (SELECT count(*) FILTER (WHERE isMoneyLaundering = 0) AS n0, count(*) FILTER (WHERE isMoneyLaundering = 1) AS n1 FROM train)
SELECT 0 AS label, CAST(n0 AS BIGINT) AS rows, CASE WHEN n0 > 0 THEN (n0 + n1) / (2.0 * n0) END AS balanced_weight,
       CASE WHEN n0 > 0 THEN 1.0 END AS scale_pos_weight FROM c
UNION ALL
SELECT 1, CAST(n1 AS BIGINT), CASE WHEN n1 > 0 THEN (n0 + n1) / (2.0 * n1) END, CASE WHEN n1 > 0 THEN n0 / greatest(n1, 1) END FROM c

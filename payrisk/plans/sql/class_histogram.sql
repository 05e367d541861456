-- Density of ln(1 + amount) in 60 equal bins over each class's own range.
WITH p AS (
    SELECT row_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, nameOrig, nameDest, CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, isFraud, isMoneyLaundering, laundering_typology, metadata, CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability, hour, day_of_week, day_of_month, month
    FROM payments
),
d AS (SELECT CAST(isMoneyLaundering AS INTEGER) AS label, ln(1 + amount) AS x FROM p
      WHERE isMoneyLaundering IS NOT NULL AND amount IS NOT NULL),
st AS (SELECT label, min(x) AS lo, max(x) AS hi, count(*) AS n,
              CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 60 ELSE 1.0 END AS w FROM d GROUP BY label),
b0 AS (SELECT d.label, d.x, st.lo, st.w, least(greatest(CAST(floor((d.x - st.lo) / st.w) AS INTEGER), 0), 59) AS b
       FROM d JOIN st ON st.label = d.label),
b1 AS (SELECT *, CASE WHEN x < lo + b * w THEN b - 1 ELSE b END AS b1 FROM b0),
b2 AS (SELECT label, CASE WHEN b1 < 59 AND x >= lo + (b1 + 1) * w THEN b1 + 1 ELSE b1 END AS bin FROM b1),
cnt AS (SELECT label, bin, count(*) AS c FROM b2 GROUP BY label, bin),
grid AS (SELECT st.*, g.bin FROM st, range(0, 60) g(bin))
SELECT g.label, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS bin_start, g.lo + (g.bin + 1) * g.w AS bin_end,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count, coalesce(c.c, 0) / (g.n * g.w) AS density
FROM grid g LEFT JOIN cnt c ON c.label = g.label AND c.bin = g.bin

-- Precision and recall at every distinct score, plus the end point (1, 0).
WITH latest AS (
    SELECT model_name, eval_set, row_id, risk_score,
           row_number() OVER (PARTITION BY model_name, eval_set, row_id ORDER BY scored_at DESC) AS rn
    FROM model_scores
),
scored AS (
    SELECT l.model_name, l.eval_set, l.row_id, l.risk_score AS s, CAST(p.isMoneyLaundering AS INTEGER) AS y
    FROM latest l JOIN payments p ON l.row_id = p.row_id
    WHERE l.rn = 1 AND l.risk_score IS NOT NULL AND NOT isnan(l.risk_score)
      AND p.isMoneyLaundering IS NOT NULL
),
cnt AS (
    SELECT model_name, eval_set, s, CAST(sum(y) AS DOUBLE) AS pos, CAST(sum(1 - y) AS DOUBLE) AS neg
    FROM scored GROUP BY model_name, eval_set, s
),
cum AS (
    SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
           sum(pos) OVER g AS P, sum(neg) OVER g AS N
    FROM cnt
    WINDOW w AS (PARTITION BY model_name, eval_set ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY model_name, eval_set)
)
SELECT model_name, eval_set, s AS threshold, cp / (cp + cn) AS precision,
       CASE WHEN P > 0 THEN cp / P END AS recall, P / (P + N) AS no_skill
FROM cum
UNION ALL
SELECT DISTINCT model_name, eval_set, CAST(NULL AS DOUBLE), 1.0, 0.0, P / (P + N) FROM cum

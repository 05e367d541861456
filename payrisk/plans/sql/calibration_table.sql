-- Mean score against observed positive rate per model, held-out set and tenth of the score range.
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
g AS (
    SELECT model_name, eval_set, CAST(least(floor(s * 10), 9) AS INTEGER) AS score_bin,
           CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
           avg(s) AS mean_score
    FROM scored GROUP BY 1, 2, 3
)
SELECT model_name, eval_set, score_bin, rows, positives, mean_score, positives / rows AS observed_rate FROM g

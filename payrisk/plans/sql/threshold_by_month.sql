-- The F1-best grid threshold per model, held-out set and payment month, lowest on ties.
WITH latest AS (
    SELECT model_name, eval_set, row_id, risk_score,
           row_number() OVER (PARTITION BY model_name, eval_set, row_id ORDER BY scored_at DESC) AS rn
    FROM model_scores
),
scored AS (
    SELECT l.model_name, l.eval_set, p.month, l.row_id, l.risk_score AS s, CAST(p.isMoneyLaundering AS INTEGER) AS y
    FROM latest l JOIN payments p ON l.row_id = p.row_id
    WHERE l.rn = 1 AND l.risk_score IS NOT NULL AND NOT isnan(l.risk_score)
      AND p.isMoneyLaundering IS NOT NULL AND p.month IS NOT NULL
),
grid AS (SELECT i / 100e0 AS t FROM range(1, 100) r(i)),
groups AS (
    SELECT model_name, eval_set, month, count(*) AS n, sum(y) AS P
    FROM scored GROUP BY model_name, eval_set, month
),
sweep AS (
    SELECT g.model_name, g.eval_set, g.month, grid.t AS threshold,
           CAST(count(*) FILTER (WHERE sc.y = 1) AS BIGINT) AS true_positives,
           CAST(count(*) FILTER (WHERE sc.y = 0) AS BIGINT) AS false_positives,
           CAST(g.P - count(*) FILTER (WHERE sc.y = 1) AS BIGINT) AS false_negatives,
           CAST(count(sc.row_id) AS BIGINT) AS alerts, g.n AS n
    FROM groups g CROSS JOIN grid
    LEFT JOIN scored sc ON sc.model_name = g.model_name AND sc.eval_set = g.eval_set
         AND sc.month = g.month AND sc.s >= grid.t
    GROUP BY g.model_name, g.eval_set, g.month, grid.t, g.P, g.n
),
rated AS (
    SELECT *,
      CASE WHEN alerts > 0 THEN true_positives / alerts ELSE 0.0 END AS precision,
      CASE WHEN true_positives + false_negatives > 0 THEN true_positives / (true_positives + false_negatives) ELSE 0.0 END AS recall,
      CASE WHEN 2 * true_positives + false_positives + false_negatives > 0
           THEN 2.0 * true_positives / (2 * true_positives + false_positives + false_negatives) ELSE 0.0 END AS f1_score
    FROM sweep
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, eval_set, month ORDER BY f1_score DESC, threshold) AS r
    FROM rated
)
SELECT model_name, eval_set, month, CAST(n AS BIGINT) AS rows, CAST(true_positives + false_negatives AS BIGINT) AS positives,
       threshold, precision, recall, f1_score, alerts
FROM ranked WHERE r = 1

-- All candidates: validation PR-AUC, ROC-AUC and F1-best threshold, then test
-- results at that threshold.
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
),
grid AS (SELECT i / 100e0 AS t FROM range(1, 100) r(i)),
groups AS (SELECT model_name, eval_set, count(*) AS n, sum(y) AS P FROM scored GROUP BY model_name, eval_set),
sweep AS (
    SELECT g.model_name, g.eval_set, grid.t AS threshold,
           CAST(count(*) FILTER (WHERE sc.y = 1) AS BIGINT) AS true_positives,
           CAST(count(*) FILTER (WHERE sc.y = 0) AS BIGINT) AS false_positives,
           CAST(g.P - count(*) FILTER (WHERE sc.y = 1) AS BIGINT) AS false_negatives,
           CAST(g.n - g.P - count(*) FILTER (WHERE sc.y = 0) AS BIGINT) AS true_negatives,
           CAST(count(sc.row_id) AS BIGINT) AS alerts, g.n AS n
    FROM groups g CROSS JOIN grid
    LEFT JOIN scored sc ON sc.model_name = g.model_name AND sc.eval_set = g.eval_set AND sc.s >= grid.t
    GROUP BY g.model_name, g.eval_set, grid.t, g.P, g.n
),
rated AS (
    SELECT *,
      CASE WHEN alerts > 0 THEN true_positives / alerts ELSE 0.0 END AS precision,
      CASE WHEN true_positives + false_negatives > 0 THEN true_positives / (true_positives + false_negatives) ELSE 0.0 END AS recall,
      CASE WHEN 2 * true_positives + false_positives + false_negatives > 0
           THEN 2.0 * true_positives / (2 * true_positives + false_positives + false_negatives) ELSE 0.0 END AS f1_score
    FROM sweep
),
best AS (
    SELECT model_name, threshold AS val_threshold, f1_score AS val_f1 FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name, eval_set ORDER BY f1_score DESC, threshold) AS r
        FROM rated) WHERE r = 1 AND eval_set = 'validation'
),
curve AS (
    SELECT model_name, eval_set,
           CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS pr_auc,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(neg * (cp - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
    FROM cum GROUP BY model_name, eval_set
),
t AS (
    SELECT sc.model_name,
           count(*) FILTER (WHERE sc.s >= b.val_threshold AND y = 1) AS tp,
           count(*) FILTER (WHERE sc.s >= b.val_threshold AND y = 0) AS fp,
           count(*) FILTER (WHERE sc.s < b.val_threshold AND y = 1) AS fn
    FROM scored sc JOIN best b ON b.model_name = sc.model_name
    WHERE sc.eval_set = 'test' GROUP BY sc.model_name
)
SELECT v.model_name, v.pr_auc AS val_pr_auc, v.roc_auc AS val_roc_auc, b.val_threshold, b.val_f1,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS test_precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS test_recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS test_f1,
       CAST(tp + fp AS BIGINT) AS test_alerts, te.pr_auc AS test_pr_auc
FROM curve v LEFT JOIN best b ON b.model_name = v.model_name
LEFT JOIN t ON t.model_name = v.model_name
LEFT JOIN curve te ON te.model_name = v.model_name AND te.eval_set = 'test'
WHERE v.eval_set = 'validation'

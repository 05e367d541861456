-- The full metric record per model and held-out set at threshold 0.5.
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
conf AS (
    SELECT model_name, eval_set,
           CAST(count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE s < 0.5 AND y = 1) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE s < 0.5 AND y = 0) AS BIGINT) AS tn
    FROM scored GROUP BY model_name, eval_set
),
ap AS (
    SELECT model_name, eval_set,
           CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS pr_auc,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(neg * (cp - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
    FROM cum GROUP BY model_name, eval_set
),
ev AS (
    SELECT c.model_name, c.eval_set, 0.5 AS threshold,
           (tp + tn) / (tp + fp + fn + tn) AS accuracy,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score,
           a.pr_auc, a.roc_auc, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
           tn AS true_negatives, tp + fn AS positives, tp + fp AS alerts,
           round(100.0 * (tp + fp) / (tp + fp + fn + tn), 6) AS alert_rate_percent
    FROM conf c JOIN ap a ON a.model_name = c.model_name AND a.eval_set = c.eval_set
)
SELECT * FROM ev

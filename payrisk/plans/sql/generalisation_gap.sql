-- Test minus validation for precision, recall, F1 and PR-AUC of the decision
-- model at its frozen threshold.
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
dec AS (
    SELECT selected_model AS m, selected_threshold AS t FROM model_decisions
    ORDER BY decided_at DESC, decision_id DESC LIMIT 1
),
c AS (
    SELECT sc.eval_set,
           count(*) FILTER (WHERE sc.s >= dec.t AND y = 1) AS tp,
           count(*) FILTER (WHERE sc.s >= dec.t AND y = 0) AS fp,
           count(*) FILTER (WHERE sc.s < dec.t AND y = 1) AS fn
    FROM scored sc, dec WHERE sc.model_name = dec.m GROUP BY sc.eval_set
),
ap AS (
    SELECT eval_set, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS pr_auc
    FROM cum, dec WHERE cum.model_name = dec.m GROUP BY eval_set
),
m AS (
    SELECT c.eval_set,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score,
           ap.pr_auc
    FROM c LEFT JOIN ap ON ap.eval_set = c.eval_set
),
long AS (
    SELECT eval_set, 'precision' AS metric, precision AS value FROM m
    UNION ALL SELECT eval_set, 'recall', recall FROM m
    UNION ALL SELECT eval_set, 'f1_score', f1_score FROM m
    UNION ALL SELECT eval_set, 'pr_auc', pr_auc FROM m
),
names AS (SELECT unnest(['precision', 'recall', 'f1_score', 'pr_auc']) AS metric),
w AS (
    SELECT n.metric, v.value AS validation, t.value AS test
    FROM names n
    LEFT JOIN long v ON v.metric = n.metric AND v.eval_set = 'validation'
    LEFT JOIN long t ON t.metric = n.metric AND t.eval_set = 'test'
)
SELECT metric, validation, test, round(test - validation, 6) AS gap, abs(round(test - validation, 6)) < 0.05 AS consistent
FROM w

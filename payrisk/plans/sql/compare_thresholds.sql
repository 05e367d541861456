-- Decision model on test at 0.5 and at its frozen threshold.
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
dec AS (
    SELECT selected_model AS m, selected_threshold AS t FROM model_decisions
    ORDER BY decided_at DESC, decision_id DESC LIMIT 1
),
test AS (SELECT sc.s, sc.y FROM scored sc, dec WHERE sc.model_name = dec.m AND sc.eval_set = 'test'),
th AS (SELECT 'default' AS source, 0.5 AS threshold UNION ALL SELECT 'optimised', t FROM dec),
c AS (
    SELECT th.source, th.threshold,
           count(*) FILTER (WHERE test.s >= th.threshold AND y = 1) AS tp,
           count(*) FILTER (WHERE test.s >= th.threshold AND y = 0) AS fp,
           count(*) FILTER (WHERE test.s < th.threshold AND y = 1) AS fn
    FROM th LEFT JOIN test ON TRUE GROUP BY th.source, th.threshold
)
SELECT source, threshold,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score,
       CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
       CAST(fn AS BIGINT) AS false_negatives, CAST(tp + fp AS BIGINT) AS alerts
FROM c

-- Per-class precision, recall, F1 and support of the decision model on test,
-- with accuracy and macro and weighted means.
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
test AS (
    SELECT sc.row_id, sc.s, sc.y, dec.t, CASE WHEN sc.s >= dec.t THEN 1 ELSE 0 END AS pred
    FROM scored sc, dec WHERE sc.model_name = dec.m AND sc.eval_set = 'test'
),
labelled AS (
    SELECT *, CASE WHEN y = 1 AND pred = 1 THEN 'True positive' WHEN y = 0 AND pred = 1 THEN 'False positive'
                   WHEN y = 1 AND pred = 0 THEN 'False negative' ELSE 'True negative' END AS outcome
    FROM test
),
c AS (
    SELECT CAST(count(*) FILTER (WHERE pred = 1 AND y = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE pred = 1 AND y = 0) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE pred = 0 AND y = 1) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE pred = 0 AND y = 0) AS BIGINT) AS tn
    FROM labelled
),
k AS (
    SELECT *, CAST(tp + fp + fn + tn AS DOUBLE) AS n,
      CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
      CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
      CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0.0 END AS f0,
      CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
      CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
      CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
      CAST(tn + fp AS DOUBLE) AS s0, CAST(tp + fn AS DOUBLE) AS s1
    FROM c
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM k
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM k
UNION ALL SELECT 'accuracy', CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END,
                 CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END, CAST(n AS BIGINT) FROM k
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM k
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0.0 END,
                 CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0.0 END,
                 CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0.0 END, CAST(n AS BIGINT) FROM k

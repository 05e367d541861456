-- Actual by predicted counts of the decision model on test.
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
)
SELECT 0 AS actual, 0 AS predicted, tn AS count FROM c
UNION ALL SELECT 0, 1, fp FROM c UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c

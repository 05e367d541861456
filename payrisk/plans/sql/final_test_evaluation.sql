-- The decision model's test rows labelled at the frozen threshold.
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
)
SELECT l.row_id, l.y AS true_label, l.s AS risk_score, l.pred AS predicted_label, l.outcome,
       p.type, p.category, CASE WHEN isnan(p.amount) THEN NULL ELSE p.amount END AS amount,
       CASE WHEN isnan(p.oldbalanceOrg) THEN NULL ELSE p.oldbalanceOrg END AS oldbalanceOrg,
       CASE WHEN isnan(p.newbalanceOrig) THEN NULL ELSE p.newbalanceOrig END AS newbalanceOrig, p.hour
FROM labelled l JOIN payments p ON p.row_id = l.row_id

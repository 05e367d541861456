-- Scored rows, alerts, confirmed alerts and positives per model and set at the
-- frozen threshold, the latest score per (model, set, row) counting once.
WITH latest AS (
    SELECT model_name, eval_set, row_id, risk_score,
           row_number() OVER (PARTITION BY model_name, eval_set, row_id ORDER BY scored_at DESC) AS rn
    FROM model_scores
),
dec AS (SELECT selected_threshold AS t FROM model_decisions ORDER BY decided_at DESC, decision_id DESC LIMIT 1),
s AS (
    SELECT l.model_name, l.eval_set, l.risk_score AS s, p.isMoneyLaundering AS y
    FROM latest l JOIN payments p ON p.row_id = l.row_id
    WHERE l.rn = 1 AND l.risk_score IS NOT NULL AND NOT isnan(l.risk_score) AND p.isMoneyLaundering IS NOT NULL
)
SELECT model_name, eval_set, CAST(count(*) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE s >= dec.t) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE s >= dec.t AND y = 1) AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives
FROM s, dec GROUP BY model_name, eval_set

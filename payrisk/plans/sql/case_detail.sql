-- The five top pool cases in long form, one row per attribute.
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
banded AS (
    SELECT *, CASE WHEN s >= t THEN 'High' WHEN s >= t / 2 THEN 'Medium' ELSE 'Low' END AS risk_band FROM labelled
),
anyhigh AS (SELECT count(*) FILTER (WHERE risk_band = 'High') > 0 AS h FROM banded),
pool AS (
    SELECT CAST(row_number() OVER (ORDER BY s DESC, row_id) AS INTEGER) AS pool_rank, row_id, s AS risk_score,
           risk_band, outcome, t
    FROM banded, anyhigh WHERE NOT anyhigh.h OR risk_band = 'High'
    QUALIFY pool_rank <= 100
),
cases AS (SELECT * FROM pool WHERE pool_rank <= 5),
attrs AS (
    SELECT c.row_id, c.risk_score, c.risk_band, c.risk_score >= c.t AS above_threshold, c.outcome,
           p.type, CASE WHEN isnan(p.amount) THEN NULL ELSE p.amount END AS amount, p.category,
           CASE WHEN isnan(p.oldbalanceOrg) THEN NULL ELSE p.oldbalanceOrg END AS oldbalanceOrg,
           CASE WHEN isnan(p.newbalanceOrig) THEN NULL ELSE p.newbalanceOrig END AS newbalanceOrig,
           p.hour, p.day_of_week, p.day_of_month, p.month
    FROM cases c JOIN payments p ON p.row_id = c.row_id
)
SELECT row_id, a.attribute, a.value, risk_score, risk_band, above_threshold, outcome
FROM attrs, LATERAL (VALUES
    ('type', type), ('amount', CAST(amount AS VARCHAR)), ('category', category),
    ('oldbalanceOrg', CAST(oldbalanceOrg AS VARCHAR)), ('newbalanceOrig', CAST(newbalanceOrig AS VARCHAR)),
    ('hour', CAST(hour AS VARCHAR)), ('day_of_week', CAST(day_of_week AS VARCHAR)),
    ('day_of_month', CAST(day_of_month AS VARCHAR)), ('month', CAST(month AS VARCHAR))
) a(attribute, value)

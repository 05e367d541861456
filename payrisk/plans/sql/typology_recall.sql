-- Test cases caught and missed per laundering typology at the frozen threshold.
WITH latest AS (
    SELECT model_name, eval_set, row_id, risk_score,
           row_number() OVER (PARTITION BY model_name, eval_set, row_id ORDER BY scored_at DESC) AS rn
    FROM model_scores
),
scored AS (
    SELECT l.model_name, l.eval_set, l.row_id, l.risk_score AS s, CAST(p.isMoneyLaundering AS INTEGER) AS y,
           p.laundering_typology
    FROM latest l JOIN payments p ON l.row_id = p.row_id
    WHERE l.rn = 1 AND l.risk_score IS NOT NULL AND NOT isnan(l.risk_score)
      AND p.isMoneyLaundering IS NOT NULL
),
dec AS (
    SELECT selected_model AS m, selected_threshold AS t FROM model_decisions
    ORDER BY decided_at DESC, decision_id DESC LIMIT 1
),
test AS (
    SELECT sc.laundering_typology, sc.y, CASE WHEN sc.s >= dec.t THEN 1 ELSE 0 END AS pred
    FROM scored sc, dec WHERE sc.model_name = dec.m AND sc.eval_set = 'test'
),
g AS (
    SELECT laundering_typology, CAST(count(*) AS BIGINT) AS test_rows,
           CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
           CAST(count(*) FILTER (WHERE pred = 1 AND y = 1) AS BIGINT) AS caught,
           CAST(count(*) FILTER (WHERE pred = 0 AND y = 1) AS BIGINT) AS missed,
           CAST(count(*) FILTER (WHERE pred = 1 AND y = 0) AS BIGINT) AS false_alarms
    FROM test GROUP BY laundering_typology
)
SELECT laundering_typology, test_rows, positives, caught, missed, false_alarms,
       round(CASE WHEN positives > 0 THEN caught / positives ELSE 0 END, 6) AS recall,
       round(100.0 * (caught + false_alarms) / test_rows, 4) AS alert_rate_percent
FROM g

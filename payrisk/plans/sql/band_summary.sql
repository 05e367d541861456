-- Count and share per risk band, with alerts per 10,000.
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
bands AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) v(risk_band)),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE risk_band = 'High') AS hi FROM banded)
SELECT b.risk_band, CAST(count(x.row_id) AS BIGINT) AS count,
       CASE WHEN tot.n > 0 THEN 100.0 * count(x.row_id) / tot.n ELSE 0.0 END AS percent,
       CAST(tot.n AS BIGINT) AS rows_scored, CAST(tot.hi AS BIGINT) AS alerts,
       CASE WHEN tot.n > 0 THEN 10000.0 * tot.hi / tot.n ELSE 0.0 END AS alerts_per_10k
FROM bands b CROSS JOIN tot LEFT JOIN banded x ON x.risk_band = b.risk_band
GROUP BY b.risk_band, tot.n, tot.hi

-- Population stability of each model's test scores against its validation scores.
WITH latest AS (
    SELECT model_name, eval_set, row_id, risk_score,
           row_number() OVER (PARTITION BY model_name, eval_set, row_id ORDER BY scored_at DESC) AS rn
    FROM model_scores
),
s AS (
    SELECT l.model_name, l.eval_set, least(CAST(floor(l.risk_score * 10) AS INTEGER), 9) AS bin
    FROM latest l JOIN payments p ON p.row_id = l.row_id
    WHERE l.rn = 1 AND l.risk_score IS NOT NULL AND NOT isnan(l.risk_score) AND p.isMoneyLaundering IS NOT NULL
),
c AS (SELECT model_name, bin, count(*) FILTER (WHERE eval_set = 'validation') AS v,
             count(*) FILTER (WHERE eval_set = 'test') AS t FROM s GROUP BY model_name, bin),
tot AS (SELECT model_name, sum(v) AS nv, sum(t) AS nt FROM c GROUP BY model_name),
g AS (SELECT tot.*, b.bin FROM tot, range(0, 10) b(bin)),
j AS (SELECT g.model_name, g.nv, g.nt, coalesce(c.v, 0) AS v, coalesce(c.t, 0) AS t
      FROM g LEFT JOIN c ON c.model_name = g.model_name AND c.bin = g.bin WHERE g.nv > 0 AND g.nt > 0)
SELECT model_name, CAST(any_value(nv) AS BIGINT) AS validation_rows, CAST(any_value(nt) AS BIGINT) AS test_rows,
       sum((greatest(t / nt, 1e-4) - greatest(v / nv, 1e-4)) * ln(greatest(t / nt, 1e-4) / greatest(v / nv, 1e-4))) AS psi,
       max(abs(t / nt - v / nv)) AS max_bin_share_shift,
       sum((greatest(t / nt, 1e-4) - greatest(v / nv, 1e-4)) * ln(greatest(t / nt, 1e-4) / greatest(v / nv, 1e-4))) > 0.25 AS material_shift
FROM j GROUP BY model_name

-- Level and positive counts of type and category per payment month.
WITH long AS (
    SELECT month, 'type' AS column_name, type AS level, isMoneyLaundering AS y FROM payments
    UNION ALL
    SELECT month, 'category', category, isMoneyLaundering FROM payments
)
SELECT month, column_name, level, CAST(count(*) AS BIGINT) AS count,
       CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE y IS NULL) AS BIGINT) AS unlabelled
FROM long WHERE level IS NOT NULL GROUP BY month, column_name, level

-- The ten busiest originating and destination accounts with their share of payments and positives.
WITH long AS (
    SELECT 'originator' AS role, nameOrig AS account, isMoneyLaundering AS y FROM payments
    UNION ALL SELECT 'destination', nameDest, isMoneyLaundering FROM payments
),
g AS (SELECT role, account, count(*) AS payments, count(*) FILTER (WHERE y = 1) AS positives
      FROM long WHERE account IS NOT NULL GROUP BY role, account),
r AS (SELECT *, sum(payments) OVER (PARTITION BY role) AS total,
             row_number() OVER (PARTITION BY role ORDER BY payments DESC, account) AS account_rank FROM g)
SELECT role, CAST(account_rank AS INTEGER) AS account_rank, account, CAST(payments AS BIGINT) AS payments,
       100.0 * payments / total AS share_percent, CAST(positives AS BIGINT) AS positives
FROM r WHERE account_rank <= 10

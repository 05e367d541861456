-- Payments dated more than 14 days before the latest payment that arrived earlier (row_id order).
WITH d AS (
    SELECT row_id, make_date(2026, month, day_of_month) AS payment_date
    FROM payments WHERE month IS NOT NULL AND day_of_month IS NOT NULL
),
m AS (
    SELECT row_id, payment_date,
           max(payment_date) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
    FROM d
)
SELECT row_id, payment_date, latest_earlier_date, CAST(datediff('day', payment_date, latest_earlier_date) AS INTEGER) AS days_before
FROM m WHERE datediff('day', payment_date, latest_earlier_date) > 14

-- Since when each unreconciled account's closing balances have differed.
WITH postings AS (
    SELECT ledger, booked_at, receiver AS account, coalesce(amount, 0) AS amount FROM ledger_entries
    UNION ALL
    SELECT ledger, booked_at, sender, -coalesce(amount, 0) FROM ledger_entries
),
closings AS (
    SELECT DISTINCT
        account,
        booked_at::DATE AS day,
        sum(if(ledger = 'internal', amount, -amount))
            OVER (PARTITION BY account ORDER BY booked_at::DATE) AS closing
    FROM postings
    WHERE account IS NOT NULL AND ledger IN ('internal', 'chain')
)
SELECT
    account,
    arg_max(closing, day) AS final_difference,
    min(day) FILTER (last_level IS NULL OR day > last_level) AS diverged_on,
    max(abs(closing)) AS peak_difference
FROM (
    SELECT *, max(if(closing = 0, day, NULL)) OVER (PARTITION BY account) AS last_level
    FROM closings
)
GROUP BY account
HAVING final_difference <> 0

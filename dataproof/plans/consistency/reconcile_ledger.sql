-- The accounts whose two balances differ.
WITH postings AS (
    SELECT ledger, booked_at, receiver AS account, coalesce(amount, 0) AS amount FROM ledger_entries
    UNION ALL
    SELECT ledger, booked_at, sender, -coalesce(amount, 0) FROM ledger_entries
)
SELECT
    account,
    sum(if(ledger = 'internal', amount, 0)) AS internal_balance,
    sum(if(ledger = 'chain', amount, 0)) AS chain_balance,
    internal_balance - chain_balance AS difference
FROM postings
WHERE account IS NOT NULL
GROUP BY account
HAVING difference <> 0

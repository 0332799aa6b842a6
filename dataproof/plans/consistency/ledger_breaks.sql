-- The transfers that are not booked once and alike in both ledgers.
WITH booked AS (
    SELECT
        ledger, tx_id, count(*) AS entries, sum(amount) AS amount,
        min(sender) AS sender, min(receiver) AS receiver
    FROM ledger_entries
    GROUP BY ledger, tx_id
)
SELECT
    tx_id,
    coalesce(a.entries, 0) AS internal_entries,
    coalesce(b.entries, 0) AS chain_entries,
    coalesce(a.amount, 0) - coalesce(b.amount, 0) AS amount_difference,
    CASE
        WHEN a.entries IS NULL THEN 'missing_internal'
        WHEN b.entries IS NULL THEN 'missing_chain'
        WHEN a.entries > 1 OR b.entries > 1 THEN 'double_booked'
        WHEN a.sender IS DISTINCT FROM b.sender OR a.receiver IS DISTINCT FROM b.receiver
            THEN 'party_mismatch'
        WHEN a.amount IS DISTINCT FROM b.amount THEN 'amount_mismatch'
    END AS kind
FROM (FROM booked WHERE ledger = 'internal') AS a
FULL JOIN (FROM booked WHERE ledger = 'chain') AS b USING (tx_id)
WHERE kind IS NOT NULL

-- The missing and repeated numbers of each sequence.
SELECT
    ledger,
    sender,
    receiver,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    last_seq - first_seq + 1 - count(DISTINCT seq) AS missing_count,
    count(*) - count(DISTINCT seq) AS repeated_count,
    missing_count = 0 AS complete
FROM ledger_entries
WHERE sender IS NOT NULL AND receiver IS NOT NULL AND seq IS NOT NULL
GROUP BY ledger, sender, receiver

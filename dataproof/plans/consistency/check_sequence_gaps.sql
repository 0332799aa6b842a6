-- The runs of numbers missing between two parties.
SELECT
    ledger, sender, receiver,
    previous + 1 AS gap_start, seq - 1 AS gap_end, seq - previous - 1 AS missing_count
FROM (
    SELECT *, lag(seq) OVER (PARTITION BY ledger, sender, receiver ORDER BY seq) AS previous
    FROM ledger_entries
    WHERE sender IS NOT NULL AND receiver IS NOT NULL AND seq IS NOT NULL
)
WHERE seq - previous > 1

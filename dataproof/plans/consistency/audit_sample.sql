-- The 25 entries with the lowest digest of each ledger and day.
SELECT
    entry_id,
    ledger,
    booked_at::DATE AS booked_on,
    amount,
    count(*) OVER stratum AS stratum_rows,
    stratum_rows / least(stratum_rows, 25) AS weight
FROM ledger_entries
WINDOW stratum AS (PARTITION BY ledger, booked_at::DATE)
QUALIFY row_number() OVER (stratum ORDER BY md5(entry_id::VARCHAR), entry_id) <= 25

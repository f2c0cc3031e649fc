-- uses: call_snapshot
SELECT * FROM call_snapshot

SELECT folder, dt, drop_id, ok AND dt IS NOT NULL AS ready, ever_ok AND NOT ok AS stale_ok
FROM ($folder_verdicts)

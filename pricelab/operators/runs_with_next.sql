-- The runs plus the next run at 2026-11-30 06:00 UTC.
SELECT id, "timestamp" FROM runs
UNION ALL
SELECT coalesce(max(id), 0) + 1, TIMESTAMPTZ '2026-11-30 06:00:00+00' FROM runs

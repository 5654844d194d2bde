-- Due experiments a batch must skip, with the first reason that applies.
WITH d(domain) AS (VALUES ('NX Monetization'), ('NX Product'), ('NX Growth')),
due AS (
  SELECT DISTINCT d.domain, e.id
  FROM experiments e JOIN d ON starts_with(e.name, '[' || d.domain || ']')
  WHERE e.product = 'NX' AND e.archive = 0
    AND (e.status = 1 OR e.date_end >= epoch(TIMESTAMPTZ '2026-05-02 00:00:00+00')::BIGINT)
    AND e.id NOT BETWEEN 3000 AND 3020
), r AS (
  SELECT due.domain, due.id,
    CASE WHEN NOT coalesce((SELECT bool_or(experiment_event_start NOT IN ('', 'xxx')) FROM experiments x
                            WHERE x.id = due.id AND x.product = 'NX'), false) THEN 'invalid_start_event'
         WHEN NOT EXISTS (SELECT 1 FROM experiment_windows w WHERE w.id = due.id AND w.product = 'NX')
         THEN 'no_window' END AS reason
  FROM due
)
SELECT * FROM r WHERE reason IS NOT NULL

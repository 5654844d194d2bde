-- Due experiment ids per analysis domain as of 2026-06-01, deny list 3000-3020.
WITH d(domain) AS (VALUES ('NX Monetization'), ('NX Product'), ('NX Growth'))
SELECT DISTINCT d.domain, e.id
FROM experiments e JOIN d ON starts_with(e.name, '[' || d.domain || ']')
WHERE e.product = 'NX' AND e.archive = 0
  AND (e.status = 1 OR e.date_end >= epoch(TIMESTAMPTZ '2026-05-02 00:00:00+00')::BIGINT)
  AND e.id NOT BETWEEN 3000 AND 3020

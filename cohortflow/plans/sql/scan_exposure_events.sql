-- NXT_IOS app events inside experiment 3056's window, as stored.
WITH w AS (
  SELECT min(struct_pack(ds := date_start, de := date_end)) AS m
  FROM experiment_windows WHERE product = 'NX' AND id = 3056
), win AS (
  SELECT m.ds AS ws,
         CASE WHEN m.de > m.ds THEN m.de ELSE epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00')::BIGINT END AS we
  FROM w WHERE m IS NOT NULL
), x AS (
  SELECT experiment_event_start AS se FROM experiments WHERE id = 3056 AND product = 'NX'
)
SELECT e.date, e.datetime, e.event, e.source, e.unified_id, e.user_id, e.item_id, e.rights, e.country, e.auth,
       e.experiment_ids, e.experiment_variations
FROM app_events e, win
WHERE e.source = 'NXT_IOS' AND e.unified_id > 0
  AND e.datetime >= to_timestamp(win.ws) AND e.datetime <= to_timestamp(win.we)
  AND e.date BETWEEN timezone('UTC', to_timestamp(win.ws))::DATE AND timezone('UTC', to_timestamp(win.we))::DATE

-- People of experiment 3056 on NXT_IOS enrolled on the first day they have a first exposure.
WITH w AS (
  SELECT min(struct_pack(ds := date_start, de := date_end)) AS m
  FROM experiment_windows WHERE product = 'NX' AND id = 3056
), win AS (
  SELECT m.ds AS ws,
         CASE WHEN m.de > m.ds THEN m.de ELSE epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00')::BIGINT END AS we
  FROM w WHERE m IS NOT NULL
), x AS (
  SELECT experiment_event_start AS se FROM experiments WHERE id = 3056 AND product = 'NX'
), ev AS (
  SELECT e.*, e.experiment_variations[list_position(e.experiment_ids, 3056::BIGINT)] AS variation
  FROM app_events e, win, x
  WHERE e.source = 'NXT_IOS' AND e.unified_id > 0
    AND e.datetime >= to_timestamp(win.ws) AND e.datetime <= to_timestamp(win.we)
    AND e.event = x.se AND (x.se <> 'App Experiment Start' OR e.item_id = 3056)
), g AS (
  SELECT date AS dt, unified_id, variation,
         min(struct_pack(t := datetime, r := rights, u := user_id, p := payment_account_id,
                         cn := country IS NOT NULL, c := country, a := auth)) AS f
  FROM ev WHERE variation > 0 GROUP BY ALL
), daily AS (
  SELECT * FROM g WHERE timezone('UTC', f.t)::DATE = dt
)
SELECT 3056::BIGINT AS exp_id, 'NXT_IOS' AS client, 'Total' AS segment, unified_id, variation,
       floor(epoch(f.t))::BIGINT AS exp_start_dt, f.r AS rights, f.u AS user_id, f.p AS payment_account_id,
       f.c AS country, f.a AS auth
FROM daily d
WHERE dt = (SELECT min(dt) FROM daily d2 WHERE d2.unified_id = d.unified_id)

-- Parsed client lists, start-event validity and open windows of the product's experiments.
SELECT id, date_start, date_end, variations, experiment_event_start,
  CASE WHEN len(regexp_extract_all(coalesce(clients, ''), '[\p{L}\p{N}_]+')) > 0
       THEN regexp_extract_all(coalesce(clients, ''), '[\p{L}\p{N}_]+')
       ELSE ['NXT_IOS', 'NXT_ANDROID', 'NX_WEB'] END AS clients_list,
  coalesce(experiment_event_start NOT IN ('', 'xxx'), false) AS is_valid,
  NOT (date_end > date_start) AS is_open
FROM experiments WHERE product = 'NX'

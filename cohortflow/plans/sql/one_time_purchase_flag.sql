-- One-time purchase flag per subscription and plan code, from its first 'Subscribed' event.
WITH ev AS (
  SELECT * FROM subscription_events
  WHERE event IN ('Subscribed', 'Charged', 'Canceled', 'Refunded', 'Upgrade', 'Crossgrade', 'Downgrade')
), g AS (
  SELECT subscription_id, product_code,
    min(struct_pack(t := datetime, platform := platform, trial := trial, funnel_source := funnel_source,
                    product_id := product_id, user_id := user_id, unified_id := unified_id,
                    payment_account_id := payment_account_id, service_name := service_name,
                    duration_count := duration_count, nb := datetime_next_billing))
      FILTER (WHERE event = 'Subscribed') AS s
  FROM ev GROUP BY ALL
), d AS (
  SELECT subscription_id, product_code, coalesce(s.duration_count, 0) AS dc, coalesce(s.service_name, '') AS sn,
         coalesce(s.trial, 0) AS tr, coalesce(s.product_id, '') AS pid
  FROM g
)
SELECT subscription_id, product_code,
  CASE WHEN (dc = 0 AND sn = '' AND tr = 0) OR starts_with(pid, 'onetime') OR ends_with(pid, '|paid_trial')
       THEN 1 ELSE 0 END AS is_otp
FROM d

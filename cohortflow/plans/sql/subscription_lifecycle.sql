-- Lifecycle rows of subscriptions started around experiment 3056 (2026-03-13 to 2026-04-21).
WITH ev AS (
  SELECT * FROM subscription_events
  WHERE date >= DATE '2026-02-26'
    AND event IN ('Subscribed', 'Charged', 'Canceled', 'Refunded', 'Upgrade', 'Crossgrade', 'Downgrade')
), g AS (
  SELECT subscription_id, product_code,
    min(struct_pack(t := datetime, platform := platform, trial := trial, funnel_source := funnel_source,
                    product_id := product_id, user_id := user_id, unified_id := unified_id,
                    payment_account_id := payment_account_id, service_name := service_name,
                    duration_count := duration_count, nb := datetime_next_billing))
      FILTER (WHERE event = 'Subscribed') AS s,
    min(datetime) FILTER (WHERE event = 'Charged') AS c,
    min(datetime) FILTER (WHERE event = 'Canceled') AS x,
    min(datetime) FILTER (WHERE event = 'Refunded') AS r,
    min(datetime) FILTER (WHERE event IN ('Upgrade', 'Crossgrade')) AS u
  FROM ev GROUP BY ALL
), rows AS (
  SELECT subscription_id, product_code,
    coalesce(floor(epoch(s.t))::BIGINT, 0) AS subscribed_dt,
    coalesce(floor(epoch(c))::BIGINT, 0) AS charge_dt,
    coalesce(floor(epoch(x))::BIGINT, 0) AS cancel_dt,
    coalesce(floor(epoch(r))::BIGINT, 0) AS refund_dt,
    coalesce(floor(epoch(u))::BIGINT, 0) AS upgrade_dt,
    coalesce(floor(epoch(greatest(s.t, coalesce(s.nb, s.t))))::BIGINT, 0) AS first_charge_expected_dt,
    coalesce(s.platform, '') AS platform, coalesce(s.trial, 0) AS trial,
    coalesce(s.funnel_source, '') AS funnel_source, coalesce(s.product_id, '') AS product_id,
    coalesce(s.user_id, 0) AS user_id, coalesce(s.unified_id, 0) AS unified_id,
    coalesce(s.payment_account_id, 0) AS payment_account_id, coalesce(s.service_name, '') AS service_name,
    coalesce(s.duration_count, 0) AS duration_count
  FROM g
)
SELECT *,
  CASE WHEN (duration_count = 0 AND service_name = '' AND trial = 0) OR starts_with(product_id, 'onetime')
            OR ends_with(product_id, '|paid_trial') THEN 1 ELSE 0 END AS is_otp
FROM rows
WHERE timezone('UTC', to_timestamp(subscribed_dt))::DATE BETWEEN DATE '2026-02-26' AND DATE '2026-04-21'
  AND lower(funnel_source) NOT LIKE '%email%'

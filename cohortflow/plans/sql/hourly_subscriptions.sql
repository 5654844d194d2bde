-- Distinct new subscriptions per completed hour and platform over the 7 days before 2026-06-01.
WITH hours AS (
  SELECT TIMESTAMP '2026-06-01 00:00:00' - k * INTERVAL 1 HOUR AS dt FROM range(1, 169) t(k)
), p(platform) AS (VALUES ('NXT_IOS'), ('NXT_ANDROID'), ('NX_WEB')),
c AS (
  SELECT date_trunc('hour', timezone('UTC', datetime)) AS dt, platform,
         count(DISTINCT struct_pack(s := subscription_id, p := product_code)) AS n
  FROM subscription_events
  WHERE event = 'Subscribed' AND subscription_id IS NOT NULL AND subscription_id <> ''
    AND platform IN ('NXT_IOS', 'NXT_ANDROID', 'NX_WEB')
  GROUP BY ALL
)
SELECT h.dt, p.platform, coalesce(c.n, 0)::BIGINT AS subscription_cnt
FROM hours h CROSS JOIN p LEFT JOIN c ON c.dt = h.dt AND c.platform = p.platform

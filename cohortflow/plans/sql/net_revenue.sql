-- First-charge and first-refund revenue net of the store share, per subscription and plan code.
WITH ev AS (
  SELECT * FROM subscription_events
  WHERE event IN ('Subscribed', 'Charged', 'Canceled', 'Refunded', 'Upgrade', 'Crossgrade', 'Downgrade')
), g AS (
  SELECT subscription_id, product_code,
    min(struct_pack(t := datetime, p := platform)) FILTER (WHERE event = 'Subscribed') AS s,
    min(struct_pack(t := datetime, v := usd_price)) FILTER (WHERE event = 'Charged') AS c,
    min(struct_pack(t := datetime, v := CASE WHEN product_id IN ('app.nx.pro.intro.1year', 'app.nx.plus.intro.1year',
        'app.nx.pro.1year7') THEN usd_price * 19.99 / 39.99 ELSE usd_price END)) FILTER (WHERE event = 'Refunded') AS r
  FROM ev GROUP BY ALL
), p AS (
  SELECT *, coalesce(s.p, '') AS platform,
    CASE WHEN lower(coalesce(s.p, '')) LIKE '%ios%' THEN 0.70 WHEN lower(coalesce(s.p, '')) LIKE '%and%' THEN 0.85
         ELSE 1.0 END AS share
  FROM g
)
SELECT subscription_id, product_code, platform, coalesce(c.v, 0.0) * share AS revenue,
       coalesce(r.v, 0.0) * share AS refund_revenue
FROM p

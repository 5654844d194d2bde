-- Net revenue over each subscription's de-duplicated charge history.
WITH ev AS (
  SELECT * FROM subscription_events
  WHERE event IN ('Subscribed', 'Charged', 'Canceled', 'Refunded', 'Upgrade', 'Crossgrade', 'Downgrade')
), charges AS (
  SELECT subscription_id, product_code, date, datetime,
    CASE WHEN product_id IN ('app.nx.pro.intro.1year', 'app.nx.plus.intro.1year', 'app.nx.pro.1year7')
         THEN usd_price * 19.99 / 39.99 ELSE usd_price END AS price
  FROM ev WHERE event = 'Charged'
), ordered AS (
  SELECT *, lag(date) OVER (PARTITION BY subscription_id, product_code ORDER BY datetime, price, date) AS prev
  FROM charges
), kept AS (
  SELECT * FROM ordered WHERE prev IS NULL OR prev <> date
), s AS (
  SELECT subscription_id, product_code, min(struct_pack(t := datetime, p := platform)) AS f
  FROM ev WHERE event = 'Subscribed' GROUP BY ALL
)
SELECT k.subscription_id, k.product_code,
  sum(k.price * CASE
      WHEN lower(coalesce(s.f.p, '')) LIKE '%ios%' AND k.date >= coalesce(timezone('UTC', s.f.t)::DATE, DATE '1970-01-01')
           AND k.date < coalesce(timezone('UTC', s.f.t)::DATE, DATE '1970-01-01') + INTERVAL 1 YEAR THEN 0.70
      WHEN lower(coalesce(s.f.p, '')) LIKE '%ios%' OR lower(coalesce(s.f.p, '')) LIKE '%and%' THEN 0.85
      ELSE 1.0 END) AS lifetime_revenue
FROM kept k LEFT JOIN s ON k.subscription_id IS NOT DISTINCT FROM s.subscription_id
                       AND k.product_code IS NOT DISTINCT FROM s.product_code
GROUP BY ALL

-- Credit of the first upgrade or crossgrade of each subscription, from its 'usd_refund' parameter.
WITH ev AS (
  SELECT *, -coalesce(TRY_CAST(CASE WHEN list_position(param_keys, 'usd_refund') > 0
        THEN param_values[list_position(param_keys, 'usd_refund')] END AS FLOAT)::DOUBLE, 0.0) AS credit
  FROM subscription_events
  WHERE event IN ('Upgrade', 'Crossgrade')
)
SELECT subscription_id, product_code, floor(epoch(min(datetime)))::BIGINT AS upgrade_dt,
       min(struct_pack(t := datetime, v := credit)).v AS upgrade_revenue
FROM ev GROUP BY ALL

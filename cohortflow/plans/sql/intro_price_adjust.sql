-- Charge and refund events with introductory prices rescaled.
SELECT subscription_id, product_code, product_id, event, datetime,
  CASE WHEN product_id IN ('app.nx.pro.intro.1year', 'app.nx.plus.intro.1year', 'app.nx.pro.1year7')
       THEN usd_price * 19.99 / 39.99 ELSE usd_price END AS adjusted_price
FROM subscription_events WHERE event IN ('Charged', 'Refunded')

-- Each subscription's charges, at most one per calendar date, ordered by time then price.
WITH charges AS (
  SELECT subscription_id, product_code, date, datetime,
    CASE WHEN product_id IN ('app.nx.pro.intro.1year', 'app.nx.plus.intro.1year', 'app.nx.pro.1year7')
         THEN usd_price * 19.99 / 39.99 ELSE usd_price END AS price
  FROM subscription_events WHERE event = 'Charged'
), kept AS (
  SELECT * FROM (
    SELECT *, lag(date) OVER (PARTITION BY subscription_id, product_code ORDER BY datetime, price, date) AS prev
    FROM charges) WHERE prev IS NULL OR prev <> date
)
SELECT subscription_id, product_code,
       list(struct_pack(date := date, price := price) ORDER BY datetime, price, date) AS charges
FROM kept GROUP BY ALL

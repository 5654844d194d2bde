-- Enrolments of experiment 3056 on NXT_IOS with every matching subscription.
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
    min(struct_pack(t := datetime, v := usd_price)) FILTER (WHERE event = 'Charged') AS c,
    min(datetime) FILTER (WHERE event = 'Canceled') AS x,
    min(struct_pack(t := datetime, v := CASE WHEN product_id IN ('app.nx.pro.intro.1year', 'app.nx.plus.intro.1year',
        'app.nx.pro.1year7') THEN usd_price * 19.99 / 39.99 ELSE usd_price END)) FILTER (WHERE event = 'Refunded') AS r,
    min(struct_pack(t := datetime, v := -coalesce(TRY_CAST(CASE WHEN list_position(param_keys, 'usd_refund') > 0
        THEN param_values[list_position(param_keys, 'usd_refund')] END AS FLOAT)::DOUBLE, 0.0)))
      FILTER (WHERE event IN ('Upgrade', 'Crossgrade')) AS u
  FROM ev GROUP BY ALL
), life AS (
  SELECT subscription_id, product_code,
    coalesce(floor(epoch(s.t))::BIGINT, 0) AS subscribed_dt,
    coalesce(floor(epoch(c.t))::BIGINT, 0) AS charge_dt,
    coalesce(floor(epoch(x))::BIGINT, 0) AS cancel_dt,
    coalesce(floor(epoch(r.t))::BIGINT, 0) AS refund_dt,
    coalesce(floor(epoch(u.t))::BIGINT, 0) AS upgrade_dt,
    coalesce(floor(epoch(greatest(s.t, coalesce(s.nb, s.t))))::BIGINT, 0) AS first_charge_expected_dt,
    coalesce(s.platform, '') AS platform, coalesce(s.trial, 0) AS trial,
    coalesce(s.funnel_source, '') AS funnel_source, coalesce(s.product_id, '') AS product_id,
    coalesce(s.user_id, 0) AS user_id, coalesce(s.unified_id, 0) AS unified_id,
    coalesce(s.payment_account_id, 0) AS payment_account_id, coalesce(s.service_name, '') AS service_name,
    coalesce(s.duration_count, 0) AS duration_count,
    coalesce(c.v, 0.0) AS charge_price, coalesce(r.v, 0.0) AS refund_price, coalesce(u.v, 0.0) AS upgrade_revenue,
    coalesce(timezone('UTC', s.t)::DATE, DATE '1970-01-01') AS sub_date
  FROM g
), kept AS (
  SELECT *,
    CASE WHEN (duration_count = 0 AND service_name = '' AND trial = 0) OR starts_with(product_id, 'onetime')
              OR ends_with(product_id, '|paid_trial') THEN 1 ELSE 0 END AS is_otp,
    CASE WHEN lower(platform) LIKE '%ios%' THEN 0.70 WHEN lower(platform) LIKE '%and%' THEN 0.85 ELSE 1.0 END
      AS share
  FROM life
  WHERE timezone('UTC', to_timestamp(subscribed_dt))::DATE BETWEEN DATE '2026-02-26' AND DATE '2026-04-21'
    AND lower(funnel_source) NOT LIKE '%email%'
), charges AS (
  SELECT subscription_id, product_code, date, datetime,
    CASE WHEN product_id IN ('app.nx.pro.intro.1year', 'app.nx.plus.intro.1year', 'app.nx.pro.1year7')
         THEN usd_price * 19.99 / 39.99 ELSE usd_price END AS price
  FROM ev WHERE event = 'Charged'
), dedup AS (
  SELECT * FROM (
    SELECT *, lag(date) OVER (PARTITION BY subscription_id, product_code ORDER BY datetime, price, date) AS prev
    FROM charges) WHERE prev IS NULL OR prev <> date
), lifetime AS (
  SELECT d.subscription_id, d.product_code,
    sum(d.price * CASE
        WHEN lower(l.platform) LIKE '%ios%' AND d.date >= l.sub_date AND d.date < l.sub_date + INTERVAL 1 YEAR
          THEN 0.70
        WHEN lower(l.platform) LIKE '%ios%' OR lower(l.platform) LIKE '%and%' THEN 0.85
        ELSE 1.0 END) AS lifetime_revenue
  FROM dedup d JOIN life l ON d.subscription_id IS NOT DISTINCT FROM l.subscription_id
                          AND d.product_code IS NOT DISTINCT FROM l.product_code
  GROUP BY ALL
), offers AS (
  SELECT unified_id,
    count(*) FILTER (WHERE funnel_source LIKE '%Instant Offer%' AND lower(service_name) LIKE '%pro%')
      AS has_pro_instant_offer,
    count(*) FILTER (WHERE funnel_source LIKE '%Instant Offer%' AND lower(service_name) LIKE '%book%')
      AS has_book_instant_offer
  FROM kept GROUP BY ALL
), facts AS (
  SELECT k.subscription_id, k.product_code, k.subscribed_dt, k.charge_dt, k.cancel_dt, k.refund_dt, k.upgrade_dt,
    k.first_charge_expected_dt, k.platform, k.trial, k.funnel_source, k.product_id, k.user_id, k.unified_id,
    k.payment_account_id, k.service_name, k.duration_count, k.is_otp,
    k.charge_price * k.share AS revenue, k.refund_price * k.share AS refund_revenue,
    coalesce(lt.lifetime_revenue, 0.0) AS lifetime_revenue, k.upgrade_revenue,
    o.has_pro_instant_offer, o.has_book_instant_offer
  FROM kept k
  LEFT JOIN lifetime lt ON k.subscription_id IS NOT DISTINCT FROM lt.subscription_id
                       AND k.product_code IS NOT DISTINCT FROM lt.product_code
  LEFT JOIN offers o ON o.unified_id = k.unified_id
)
, w AS (
  SELECT min(struct_pack(ds := date_start, de := date_end)) AS m
  FROM experiment_windows WHERE product = 'NX' AND id = 3056
), win AS (
  SELECT m.ds AS ws,
         CASE WHEN m.de > m.ds THEN m.de ELSE epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00')::BIGINT END AS we
  FROM w WHERE m IS NOT NULL
), xs AS (
  SELECT experiment_event_start AS se FROM experiments WHERE id = 3056 AND product = 'NX'
), aev AS (
  SELECT e.*, e.experiment_variations[list_position(e.experiment_ids, 3056::BIGINT)] AS variation
  FROM app_events e, win, xs
  WHERE e.source = 'NXT_IOS' AND e.unified_id > 0
    AND e.datetime >= to_timestamp(win.ws) AND e.datetime <= to_timestamp(win.we)
    AND e.event = xs.se AND (xs.se <> 'App Experiment Start' OR e.item_id = 3056)
), fe AS (
  SELECT date AS dt, unified_id, variation,
         min(struct_pack(t := datetime, r := rights, u := user_id, p := payment_account_id,
                         cn := country IS NOT NULL, c := country, a := auth)) AS f
  FROM aev WHERE variation > 0 GROUP BY ALL
), daily AS (
  SELECT * FROM fe WHERE timezone('UTC', f.t)::DATE = dt
), enrolled AS (
  SELECT DISTINCT unified_id, variation, floor(epoch(f.t))::BIGINT AS exp_start_dt, f.p AS enrol_account_id
  FROM daily d WHERE dt = (SELECT min(dt) FROM daily d2 WHERE d2.unified_id = d.unified_id)
), joined AS (
  SELECT e.unified_id, e.variation, e.exp_start_dt AS t0, e.enrol_account_id, timezone('UTC', to_timestamp(e.exp_start_dt))::DATE AS dt,
    f.subscription_id IS NOT NULL OR f.product_code IS NOT NULL OR f.unified_id IS NOT NULL AS matched,
    CASE WHEN f.unified_id IS NULL THEN '' ELSE f.subscription_id END AS subscription_id, coalesce(f.product_id, '') AS product_id,
    coalesce(f.subscribed_dt, 0) AS sdt, coalesce(f.charge_dt, 0) AS cdt, coalesce(f.cancel_dt, 0) AS xdt,
    coalesce(f.refund_dt, 0) AS rdt, coalesce(f.upgrade_dt, 0) AS udt, coalesce(f.first_charge_expected_dt, 0) AS fce,
    coalesce(f.trial, 0) AS trial, coalesce(f.service_name, '') AS service_name, coalesce(f.is_otp, 0) AS is_otp,
    coalesce(f.revenue, 0.0) AS revenue, coalesce(f.refund_revenue, 0.0) AS refund_revenue,
    coalesce(f.lifetime_revenue, 0.0) AS lifetime_revenue, coalesce(f.upgrade_revenue, 0.0) AS upgrade_revenue,
    coalesce(f.has_pro_instant_offer, 0) AS hp, coalesce(f.has_book_instant_offer, 0) AS hb
  FROM enrolled e LEFT JOIN (SELECT DISTINCT * FROM facts WHERE unified_id > 0) f ON f.unified_id = e.unified_id
), fl AS (
  SELECT *,
    sdt BETWEEN t0 AND t0 + 604800 AS in7, sdt < t0 AS pre, is_otp = 0 AS sub, is_otp = 1 AS otp,
    trial > 0 AS is_trial, timezone('UTC', to_timestamp(cdt))::DATE = timezone('UTC', to_timestamp(sdt))::DATE AS same,
    cdt BETWEEN sdt AND fce + 86400 AS paid, rdt BETWEEN cdt AND cdt + 1209600 AS ref,
    struct_pack(a := subscription_id, b := product_id) AS k
  FROM joined
), spu AS (
  SELECT dt, variation, unified_id, count(DISTINCT k) FILTER (WHERE matched AND in7 AND sub) AS x
  FROM fl GROUP BY ALL
), spuv AS (
  SELECT dt, variation, var_samp(x) AS subscriptions_per_user_var FROM spu GROUP BY ALL
)
SELECT j.dt, j.unified_id, j.variation, j.t0 AS exp_start_dt, j.subscription_id,
       CASE WHEN j.matched THEN f.product_code ELSE '' END AS product_code, j.product_id, j.sdt AS subscribed_dt, j.cdt AS charge_dt,
       j.is_otp, j.revenue
FROM fl j LEFT JOIN (SELECT DISTINCT * FROM facts WHERE unified_id > 0) f
  ON f.unified_id = j.unified_id AND j.matched AND f.subscription_id IS NOT DISTINCT FROM j.subscription_id
     AND f.product_id = j.product_id AND f.subscribed_dt = j.sdt AND f.charge_dt = j.cdt

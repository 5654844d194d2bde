-- Lifecycle billing events from fifteen days before 2026-04-01 on.
SELECT * FROM subscription_events
WHERE date >= DATE '2026-03-17'
  AND event IN ('Subscribed', 'Charged', 'Canceled', 'Refunded', 'Upgrade', 'Crossgrade', 'Downgrade')

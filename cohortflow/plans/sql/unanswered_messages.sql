-- User messages after the last heartbeat that no bot message in their channel answers.
WITH raw AS (
  SELECT *, row_number() OVER () AS rn FROM raw_messages
), u AS (
  SELECT id, coalesce(nullif(display_name, ''), nullif(real_name, ''), nullif(name, ''), id) AS label FROM chat_users
), norm AS (
  SELECT r.rn, r.channel AS channel_id,
    CASE left(r.channel, 1) WHEN 'D' THEN 'dm' WHEN 'C' THEN 'channel' WHEN 'G' THEN 'private_or_mpim'
         ELSE 'unknown' END AS channel_type,
    coalesce(nullif(r.thread_ts, ''), r.ts) AS thread_ts, r.ts AS message_ts,
    to_timestamp(floor(r.ts::DECIMAL(20, 6))::BIGINT) AS message_dt,
    CASE WHEN coalesce(r.bot_id, '') <> '' THEN r.bot_id ELSE coalesce(r."user", '') END AS user_id,
    CASE WHEN coalesce(r.bot_id, '') <> '' THEN 'nx-bot' WHEN r."user" IS NULL THEN 'unknown_user'
         ELSE coalesce(u.label, r."user") END AS user_name,
    CASE WHEN coalesce(r.bot_id, '') <> '' THEN 1 ELSE 0 END AS is_bot,
    coalesce(r.reply_to_ts, '') AS reply_to_message_ts, coalesce(r.text, '') AS text
  FROM raw r LEFT JOIN u ON u.id = r."user"
  WHERE coalesce(r.channel, '') <> '' AND coalesce(r.ts, '') <> ''
    AND (coalesce(r.bot_id, '') <> '' OR coalesce(r.subtype, '') = '')
), log AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, message_ts ORDER BY rn) AS k FROM norm)
  WHERE k = 1
)
SELECT channel_id, channel_type, thread_ts, message_ts, message_dt, user_id, user_name, text
FROM log l
WHERE is_bot = 0 AND message_dt > (SELECT max(ts) FROM heartbeats)
  AND NOT EXISTS (SELECT 1 FROM log b WHERE b.is_bot = 1 AND b.channel_id = l.channel_id
                  AND b.reply_to_message_ts = l.message_ts)

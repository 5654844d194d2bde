-- Raw chat events shaped into message-log rows.
WITH u AS (
  SELECT id, coalesce(nullif(display_name, ''), nullif(real_name, ''), nullif(name, ''), id) AS label FROM chat_users
)
SELECT r.channel AS channel_id,
  CASE left(r.channel, 1) WHEN 'D' THEN 'dm' WHEN 'C' THEN 'channel' WHEN 'G' THEN 'private_or_mpim'
       ELSE 'unknown' END AS channel_type,
  coalesce(nullif(r.thread_ts, ''), r.ts) AS thread_ts,
  r.ts AS message_ts,
  to_timestamp(floor(r.ts::DECIMAL(20, 6))::BIGINT) AS message_dt,
  CASE WHEN coalesce(r.bot_id, '') <> '' THEN r.bot_id ELSE coalesce(r."user", '') END AS user_id,
  CASE WHEN coalesce(r.bot_id, '') <> '' THEN 'nx-bot' WHEN r."user" IS NULL THEN 'unknown_user'
       ELSE coalesce(u.label, r."user") END AS user_name,
  CASE WHEN coalesce(r.bot_id, '') <> '' THEN 1 ELSE 0 END AS is_bot,
  CASE WHEN coalesce(r.bot_id, '') <> '' THEN r.bot_id ELSE '' END AS bot_user_id,
  coalesce(r.reply_to_ts, '') AS reply_to_message_ts,
  coalesce(r.text, '') AS text,
  sha256(coalesce(r.text, '')) AS text_sha256
FROM raw_messages r LEFT JOIN u ON u.id = r."user"
WHERE coalesce(r.channel, '') <> '' AND coalesce(r.ts, '') <> ''
  AND (coalesce(r.bot_id, '') <> '' OR coalesce(r.subtype, '') = '')

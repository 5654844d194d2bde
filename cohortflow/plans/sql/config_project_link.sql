-- Project link of each experiment from its configuration text.
WITH l AS (
  SELECT id,
    CASE WHEN regexp_extract(coalesce(configuration, ''), 'project:\s*"?([^",\s]+)', 1) <> ''
         THEN regexp_extract(coalesce(configuration, ''), 'project:\s*"?([^",\s]+)', 1)
         ELSE regexp_extract(coalesce(configuration, ''), '(https?://[^\s,"]+)', 1) END AS link
  FROM experiments
)
SELECT id, split_part(link, '#', 1) AS project FROM l

-- Free-text 'other reason' answers given on 2026-05-31.
SELECT other_answer FROM exit_survey
WHERE answer = 7 AND timezone('UTC', date_created)::DATE = DATE '2026-05-31'
  AND other_answer IS NOT NULL AND other_answer <> '' AND other_answer <> '"null"'

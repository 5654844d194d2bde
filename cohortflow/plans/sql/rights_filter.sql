-- Entitlement digit per product of every rights value seen, with the classes it satisfies.
WITH r AS (SELECT DISTINCT rights FROM (SELECT rights FROM app_events UNION ALL SELECT rights FROM web_events)),
p(product, i) AS (VALUES ('pro', 0), ('edu', 1), ('sing', 2), ('practice', 3), ('book', 4)),
d AS (SELECT rights, product, ((rights // (10 ** i)::BIGINT) % 10)::INTEGER AS digit FROM r, p),
c(name, digits) AS (VALUES ('empty', [0]), ('free', [0, 4, 5]), ('finite subscription', [1, 2]), ('lifetime', [3]),
  ('any paid', [2, 3]), ('any subscription', [1, 2, 3]), ('trial', [1]), ('expired subscription', [5]),
  ('expired trial', [4]), ('expired any', [4, 5]))
SELECT rights, product, digit,
  list_sort(list_concat(['all'], coalesce((SELECT list(name) FROM c WHERE list_contains(c.digits, d.digit)), [])))
    AS classes
FROM d

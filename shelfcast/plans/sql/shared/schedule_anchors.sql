SELECT phase, horizon::INT AS horizon, first_anchor + 7 * (horizon::INT - 1) AS anchor
FROM (VALUES ('train', DATE '2018-01-01'), ('validate', DATE '2018-02-23'),
             ('predict', DATE '2018-02-16')) AS p(phase, first_anchor),
     range(1, 6) AS t(horizon)

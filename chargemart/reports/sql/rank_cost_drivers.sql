WITH facts AS (SELECT * FROM $labelled_facts),
levels AS (
    SELECT factor, level, count(*) AS n, avg(annual_charge) AS mean
    FROM facts UNPIVOT (level FOR factor IN (smoker, sex, region))
    GROUP BY factor, level
), factors AS (
    SELECT factor,
        first(level ORDER BY mean DESC, level) AS costliest,
        first(level ORDER BY mean, level) AS cheapest,
        max(mean) - min(mean) AS spread,
        sum(n * pow(mean - (SELECT avg(annual_charge) FROM facts), 2))
            / (SELECT nullif(var_pop(annual_charge) * count(*), 0) FROM facts) AS variance_share
    FROM levels
    GROUP BY factor
)
SELECT *, row_number() OVER (ORDER BY spread DESC, factor)::INTEGER AS driver_rank FROM factors

WITH this_year AS (
    SELECT DISTINCT o_custkey AS c_custkey, year(o_orderdate)::INTEGER AS order_year, true AS now
    FROM orders
    WHERE o_orderdate IS NOT NULL
),
year_before AS (
    SELECT c_custkey, order_year + 1 AS order_year, true AS earlier FROM this_year
),
compared AS (
    SELECT * FROM this_year FULL JOIN year_before USING (c_custkey, order_year)
)
SELECT c_mktsegment,
       order_year,
       count(*) FILTER (now AND earlier) AS kept,
       count(*) FILTER (earlier IS NULL) AS gained,
       count(*) FILTER (now IS NULL) AS lost,
       count(*) AS in_either
FROM compared
JOIN customer USING (c_custkey)
GROUP BY c_mktsegment, order_year

WITH lines AS (
    SELECT n_nationkey, n_name, r_name, s_nationkey,
           coalesce(l_extendedprice * (1 - l_discount), 0) AS amount
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
)
SELECT n_nationkey,
       n_name,
       r_name,
       count(*) AS line_count,
       sum(amount) AS revenue,
       sum(CASE WHEN s_nationkey = n_nationkey THEN amount ELSE 0 END) AS domestic_revenue
FROM lines
GROUP BY n_nationkey, n_name, r_name

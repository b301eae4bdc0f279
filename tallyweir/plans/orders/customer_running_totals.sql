SELECT o_orderkey,
       o_custkey,
       row_number() OVER history AS order_number,
       sum(coalesce(o_totalprice, 0)) OVER history AS running_total,
       lag(o_orderkey) OVER history AS previous_orderkey,
       (o_orderdate::DATE - lag(o_orderdate::DATE) OVER history)::INTEGER AS days_since_previous
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
WINDOW history AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)

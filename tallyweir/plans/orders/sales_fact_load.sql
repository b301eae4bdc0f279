SELECT l_orderkey,
       l_linenumber,
       l_partkey,
       l_suppkey,
       CASE WHEN o_orderkey IS NULL THEN 'no_order'
            WHEN o_orderdate IS NULL THEN 'no_date'
            WHEN c_custkey IS NULL THEN 'no_customer'
            WHEN p_partkey IS NULL THEN 'no_part'
            WHEN s_suppkey IS NULL THEN 'no_supplier'
            WHEN isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount)
            THEN 'loaded'
            ELSE 'bad_measure' END AS outcome,
       date_trunc('month', o_orderdate)::DATE AS order_month,
       o_custkey,
       c_mktsegment,
       p_brand,
       s_nationkey,
       l_quantity,
       if(outcome = 'loaded', l_extendedprice * (1 - l_discount), NULL) AS revenue
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN supplier ON l_suppkey = s_suppkey

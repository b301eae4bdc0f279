SELECT l_partkey,
       (row_number() OVER by_price)::INTEGER AS place,
       l_orderkey,
       l_linenumber,
       l_suppkey,
       l_extendedprice
FROM lineitem
WHERE l_partkey IS NOT NULL AND NOT isnan(l_extendedprice)
WINDOW by_price AS (
    PARTITION BY l_partkey
    ORDER BY l_extendedprice DESC, l_orderkey, l_linenumber NULLS LAST, l_suppkey NULLS LAST
)
QUALIFY place <= 3

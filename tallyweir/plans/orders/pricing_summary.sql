SELECT l_returnflag,
       l_linestatus,
       sum(l_quantity) AS sum_quantity,
       avg(l_discount) AS avg_discount,
       count(*) AS line_count
FROM lineitem
WHERE l_shipdate <= TIMESTAMP '1998-09-02 00:00:00'
GROUP BY l_returnflag, l_linestatus

WITH items AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY l_partkey) AS baskets FROM items),
pairs AS (
    SELECT a.l_partkey, a.baskets, b.l_partkey AS other_partkey, b.baskets AS other_baskets,
           count(*) AS together
    FROM counted AS a
    JOIN counted AS b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey
    GROUP BY ALL
)
SELECT l_partkey,
       row_number() OVER (
           PARTITION BY l_partkey ORDER BY together DESC, other_baskets, other_partkey
       )::INTEGER AS place,
       other_partkey,
       together,
       together / baskets AS confidence,
       together / baskets * (SELECT count(DISTINCT l_orderkey) FROM items) / other_baskets AS lift
FROM pairs
QUALIFY place <= 5

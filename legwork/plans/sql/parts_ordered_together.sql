WITH contents AS (SELECT DISTINCT l_orderkey AS o_orderkey, l_partkey FROM lineitem)
SELECT a.l_partkey AS part1_id, b.l_partkey AS part2_id, count(*) AS n_together,
       min(o_orderdate)::DATE AS first_together, max(o_orderdate)::DATE AS last_together
FROM contents a JOIN contents b USING (o_orderkey) LEFT JOIN orders USING (o_orderkey)
WHERE a.l_partkey < b.l_partkey
GROUP BY ALL
HAVING count(*) > 1

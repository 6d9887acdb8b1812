-- Number and value of current balances per level, each level with its own GROUP BY.
WITH s AS (
  SELECT left(b.warehouse, 3) AS branch, b.warehouse, a.group_code, b.stock_value
  FROM bin_stock b JOIN articles a ON a.item_code = b.item_code
  WHERE b.on_hand <> 0 AND (b.warehouse LIKE 'UIO%' OR b.warehouse LIKE 'GYE%')
    AND a.group_code IS NOT NULL AND a.group_code NOT IN (106, 107, 108))
SELECT 'group' AS level, branch, warehouse, group_code, count(*) AS balances, coalesce(sum(stock_value), 0) AS value
FROM s GROUP BY branch, warehouse, group_code
UNION ALL
SELECT 'warehouse', branch, warehouse, NULL, count(*), coalesce(sum(stock_value), 0) FROM s GROUP BY branch, warehouse
UNION ALL
SELECT 'branch', branch, NULL, NULL, count(*), coalesce(sum(stock_value), 0) FROM s GROUP BY branch
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), coalesce(sum(stock_value), 0) FROM s

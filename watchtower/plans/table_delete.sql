-- Inventory records whose address was never added to the ip4 watch list.
SELECT * FROM assets
WHERE ip4 NOT IN (SELECT trim(indicator) FROM indicators WHERE ind_type = 'ip4' AND lower(op) = 'add')

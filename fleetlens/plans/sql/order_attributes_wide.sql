-- The typed attributes of each order.
SELECT
    order_id,
    if(attrs_json IS NULL, NULL, coalesce(json_type(doc) = 'OBJECT', false)) AS is_valid,
    if(json_type(doc, '$.channel') = 'VARCHAR', doc ->> '$.channel', NULL) AS channel,
    if(json_type(doc, '$.gift') = 'BOOLEAN', doc ->> '$.gift', NULL)::BOOLEAN AS is_gift,
    if(json_type(doc, '$.weight_g') LIKE '%BIGINT', doc ->> '$.weight_g', NULL)::BIGINT AS weight_g,
    if(json_type(doc, '$.ship.zone') = 'VARCHAR', doc ->> '$.ship.zone', NULL) AS ship_zone
FROM (SELECT *, try_cast(attrs_json AS JSON) AS doc FROM shop_orders)

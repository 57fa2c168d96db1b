-- The delivery rules, and each record's field under each rule.
rules(rule_no, dataset, column_name, rule_name) AS (VALUES
    (1, 'customers', 'customer_id', 'not_null'), (2, 'customers', 'customer_id', 'unique'),
    (3, 'customers', 'email', 'not_null'),
    (4, 'products', 'product_id', 'not_null'), (5, 'products', 'product_id', 'unique'),
    (6, 'products', 'price', 'positive'),
    (7, 'orders', 'order_id', 'not_null'), (8, 'orders', 'order_id', 'unique'),
    (9, 'orders', 'customer_id', 'not_null'), (10, 'orders', 'status', 'accepted_values'),
    (11, 'order_items', 'order_id', 'not_null'), (12, 'order_items', 'order_item_id', 'unique'),
    (13, 'order_items', 'product_id', 'not_null'), (14, 'order_items', 'quantity', 'positive'),
    (15, 'order_items', 'unit_price', 'positive')
),
examined AS (
    SELECT drop_no, rules.*, value, coalesce(as_integer::TEXT, value) AS key_text,
        CASE rule_name WHEN 'not_null' THEN value IS NULL
            WHEN 'positive' THEN NOT is_number OR try_cast(value AS DOUBLE) <= 0
            WHEN 'accepted_values' THEN value NOT IN ('completed', 'pending', 'cancelled')
        END AS offends
    FROM fields JOIN rules
        ON rules.dataset = fields.dataset AND column_no = list_position(header, column_name)
)

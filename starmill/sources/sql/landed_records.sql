-- The archived files, their records, and each record's fields by position and by header.
dataset_columns AS (
    SELECT dataset, dataset_no, unnest(names) AS column_name, unnest(kinds) AS kind,
        generate_subscripts(names, 1) AS column_no
    FROM (VALUES
        ('customers', 1,
            ['customer_id', 'first_name', 'last_name', 'email', 'country', 'created_at'],
            ['integer', 'text', 'text', 'text', 'text', 'date']),
        ('products', 2, ['product_id', 'product_name', 'category', 'price'],
            ['integer', 'text', 'text', 'price']),
        ('orders', 3, ['order_id', 'customer_id', 'order_date', 'status'],
            ['integer', 'integer', 'date', 'text']),
        ('order_items', 4, ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'],
            ['integer', 'integer', 'integer', 'integer', 'price'])
    ) AS t(dataset, dataset_no, names, kinds)
),
files AS (
    SELECT file_id, drop_no, file_path, header_line, sha256(content) AS file_hash,
        strlen(content) AS size_bytes
    FROM (
        SELECT f.*, coalesce(header_line || chr(10) || coalesce(body, ''), '') AS content
        FROM landing_files f LEFT JOIN (
            SELECT file_id, string_agg(line_text || chr(10), '' ORDER BY line_id) AS body
            FROM landing_lines GROUP BY file_id) USING (file_id))
),
dataset_files AS (
    SELECT files.*, dataset, dataset_no, column_name AS key_column,
        upper('raw_' || dataset) AS target_table
    FROM files JOIN dataset_columns ON file_path = dataset || '.csv' AND column_no = 1
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM (
        SELECT file_id, 1 AS line_no, header_line AS line_text FROM landing_files
        UNION ALL
        SELECT file_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id), line_text
        FROM landing_lines)
),
records AS (
    SELECT drop_no, dataset, file_path AS file_name, key_column, l.*, h.fields AS header
    FROM dataset_files f
    JOIN split_lines h ON h.file_id = f.file_id AND h.line_no = 1
    JOIN split_lines l ON l.file_id = f.file_id AND l.line_no > 1
    WHERE header_line IS NOT NULL AND regexp_matches(l.line_text, '[^ \t]')
),
fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN try_cast(value AS BIGINT)
            END AS as_integer,
        regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
        CASE WHEN is_number THEN try_cast(value AS DECIMAL(10, 2)) END AS as_price,
        CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value >= '0001'
            THEN try_cast(value AS DATE) END AS as_date
    FROM (
        SELECT *, fields[column_no] AS value
        FROM (SELECT *, unnest(range(1, 1 + greatest(6, len(header)))) AS column_no FROM records))
),
cells AS (
    SELECT *, value IS NOT NULL AND CASE kind WHEN 'integer' THEN as_integer IS NULL
        WHEN 'price' THEN as_price IS NULL WHEN 'date' THEN as_date IS NULL ELSE false END AS is_bad
    FROM fields JOIN dataset_columns USING (dataset, column_no)
),
loadable_cells AS (FROM cells QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_id))

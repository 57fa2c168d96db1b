-- uses: models/current_models
SELECT f.*, email, country, product_name, category, price AS list_price, year, quarter, month_name,
    day_name
FROM fact_sales f
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_date ON date_day = order_date

-- uses: silver_order_items
SELECT row_no, price, freight_value, price::DECIMAL(19, 2) + freight_value AS total_sale FROM silver_order_items

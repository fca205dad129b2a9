-- uses: business_layer
SELECT customer_id, order_id, total_sale, running_customer_sales FROM business_layer

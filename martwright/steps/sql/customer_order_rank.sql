-- uses: business_layer
SELECT customer_id, order_id, total_sale, customer_order_rank FROM business_layer

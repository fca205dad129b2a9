-- uses: unique_orders, silver_payments
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    coalesce(sum(payment_value) FILTER (payment_type = 'credit_card'), 0) AS credit_card,
    coalesce(sum(payment_value) FILTER (payment_type = 'debit_card'), 0) AS debit_card,
    coalesce(sum(payment_value) FILTER (payment_type = 'bank_slip'), 0) AS bank_slip,
    coalesce(sum(payment_value) FILTER (payment_type = 'voucher'), 0) AS voucher,
    coalesce(sum(payment_value), 0) - credit_card - debit_card - bank_slip - voucher AS other_types,
    count(*) AS payment_count,
    count(DISTINCT order_id) FILTER (payments > 1) AS split_orders,
    avg(payment_installments) AS average_installments
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS payments FROM silver_payments)
JOIN unique_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1

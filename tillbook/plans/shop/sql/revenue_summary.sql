WITH lines AS (
    SELECT category, supplier_id, date_trunc('month', order_date)::DATE AS sales_month, order_id,
        user_id, quantity::DECIMAL(20, 0) * order_items.price AS revenue
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN products USING (product_id)
)
SELECT grouping(category) = 0 AS by_category,
    grouping(supplier_id) = 0 AS by_supplier,
    grouping(sales_month) = 0 AS by_month,
    category, supplier_id, sales_month,
    coalesce(sum(revenue), 0) AS total_sales,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS buyer_count
FROM lines
GROUP BY CUBE (category, supplier_id, sales_month)
HAVING count(*) > 0

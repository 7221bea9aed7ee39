WITH sold AS (
    SELECT product_id, count(*) AS lines, sum(quantity::DECIMAL(20, 0) * price) AS revenue
    FROM order_items
    GROUP BY ALL
),
rated AS (
    SELECT supplier_id, name AS supplier_name,
        count(product_id) AS product_count,
        count(product_id) FILTER (stock_quantity < 10) AS low_stock_count,
        count(product_id) FILTER (lines IS NULL) AS unsold_count,
        coalesce(sum(revenue), 0) AS total_sales,
        first(product_id ORDER BY revenue DESC, product_id) FILTER (revenue IS NOT NULL)
            AS best_product_id
    FROM suppliers
    LEFT JOIN products USING (supplier_id)
    LEFT JOIN sold USING (product_id)
    GROUP BY supplier_id, name
)
SELECT *, rank() OVER (ORDER BY total_sales DESC) AS sales_rank
FROM rated

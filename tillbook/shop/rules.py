"""Key constraints and thresholds for the shop tables."""

from tillbook.operators.constraints import TableRules

# Stock strictly below this many units is low.
LOW_STOCK_THRESHOLD = 10

# Foreign keys by table; each table's first column is its primary key.
SHOP_RULES = {
    "shop_users": TableRules(),
    "suppliers": TableRules(),
    "products": TableRules(parents={"supplier_id": "suppliers"}),
    "shop_orders": TableRules(parents={"user_id": "shop_users"}),
    "order_items": TableRules(
        parents={"order_id": "shop_orders", "product_id": "products"}
    ),
}

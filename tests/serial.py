"""Sequential, brute-force reference implementations of the order-dependent operators."""

from collections import Counter, defaultdict


def fold_balances(postings):
    """Map each ``seq`` to (rejected, balance).

    Each posting is (seq, account, opening_balance, delta, check_funds).
    """
    balances, outcomes = {}, {}
    for seq, account, opening_balance, delta, check_funds in sorted(postings):
        old_balance = balances.get(account, opening_balance)
        new_balance = (
            None if old_balance is None or delta is None else old_balance + delta
        )
        rejected = bool(check_funds) and new_balance is not None and new_balance < 0
        balances[account] = old_balance if rejected else new_balance
        outcomes[seq] = (rejected, balances[account])
    return outcomes


def allocate(request_lines):
    """Map each rejected ``seq`` to the products with insufficient stock.

    Each request line is (seq, product, quantity, opening_stock).
    """
    stock = {}
    requests = defaultdict(dict)
    rejected = {}
    for seq, product, quantity, opening_stock in request_lines:
        stock[product] = opening_stock
        requests[seq][product] = quantity
    for seq, demand in sorted(requests.items()):
        if shortages := {
            product for product in demand if stock[product] < demand[product]
        }:
            rejected[seq] = shortages
        else:
            stock.update(
                {product: stock[product] - demand[product] for product in demand}
            )
    return rejected


def deduct_stock(requests, products, items):
    """Return each request's (status, units, shortages), the final stock and accepted counts.

    A product that has a ``seq`` is not visible to earlier requests.
    """
    stock = {row["product_id"]: row["stock_quantity"] for row in products}
    added_at_seq = {row["product_id"]: row["seq"] for row in products if "seq" in row}
    order_lines = defaultdict(list)
    outcomes = {}
    accepted_counts = Counter()
    for row in items:
        if row["order_id"] is not None:
            order_lines[row["order_id"]].append((row["product_id"], row["quantity"]))
    order_id_by_seq = {
        r["seq"]: r["order_id"] for r in requests if r["request_type"] == "deduct_stock"
    }
    for seq, order_id in sorted(order_id_by_seq.items()):
        if any(
            quantity is None or quantity < 0 for _, quantity in order_lines[order_id]
        ):
            outcomes[seq] = ("bad_quantity", 0, {None})
            continue
        demand = Counter()
        for product, quantity in order_lines[order_id]:
            if added_at_seq.get(product, seq) <= seq:
                demand[product] += quantity
        tracked_demand = {
            product: units
            for product, units in demand.items()
            if stock.get(product) is not None
        }
        if shortages := {
            product
            for product, units in tracked_demand.items()
            if stock[product] < units
        }:
            outcomes[seq] = ("insufficient_stock", 0, shortages)
            continue
        stock.update(
            {
                product: stock[product] - units
                for product, units in tracked_demand.items()
            }
        )
        accepted_counts.update(demand.keys())
        outcomes[seq] = ("accepted", sum(tracked_demand.values()), {None})
    return outcomes, stock, accepted_counts


def find_connected_components(edges):
    """Map each node in ``edges`` to the (minimum node, size) of its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }

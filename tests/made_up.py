"""Synthetic test tables; all names, addresses and emails are fictitious.

Only key constraints are guaranteed. Any other value may be null, any foreign key may be orphaned,
text is deliberately misspelled, IDs span the 64-bit range, and one hot key has a third of the rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

NAMES = [
    "Ann",
    "ann",
    " Ann",
    "ANN ",
    "Émile",
    "émile",
    "Émile",
    "",
    "  ",
    "😀" * 50,
    "x" * 51,
]
VALID_TRANSACTION_TYPES = ["Deposit", "Withdrawal"] * 6 + ["Transfer", "Purchase"] * 2
INVALID_TRANSACTION_TYPES = ["Credit", "deposit", "Withdrawal ", ""]
ACCOUNT_TYPES = ["Savings", "Checking", "Credit"] * 4 + ["savings", "", "x" * 21]
STATUSES = ["Active", "Inactive"] * 5 + ["inactive", "Active     "]
CATEGORIES = ["Toys", "Toys", "Toys", "toys", "Bath", "Éclairs", ""]
NOTES = ["", 'a "quoted"\tnote\nover two lines', "支払い", "y" * 3000]
DATES = [
    date(1999, 12, 31),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 1, 30),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 10, 2),
    date(2024, 10, 3),
    date(2024, 11, 30),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 2, 2),
]
MAX_AMOUNT = Decimal("9999999999999.99")


class RandomDataGenerator(Random):
    def ids(self, count):
        """Sample unique IDs from dense, negative and very large ranges."""
        pool = [
            *range(1, 2 * count),
            *range(-count // 4, 1),
            *range(2**62, 2**62 + count // 4),
        ]
        return [1, *self.sample(pool[1:], count - 1)]

    def pointer(self, ids):
        """Sample a skewed foreign key: the first ID a third of the time, occasionally an orphan."""
        return self.choices([ids[0], self.choice(ids), 2**61], [33, 62, 5])[0]

    def money(self):
        cents = self.choices(
            [self.randrange(150_000), 50_000, 0, -2_550], [85, 5, 5, 5]
        )[0]
        return MAX_AMOUNT if self.random() < 0.002 else Decimal(cents) / 100

    def holed(self, *values):
        return tuple(None if self.random() < 0.05 else value for value in values)

    def delivered(self, rows):
        """Duplicate some rows, one of them many times, and shuffle the result."""
        with_duplicates = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *[rows[len(rows) // 2]] * 45,
        ]
        return self.sample(with_duplicates, len(with_duplicates))

    def feed(self, count, make_payload):
        timestamps = (
            datetime(2025, 1, 13) + timedelta(minutes=30 * i) for i in range(count)
        )
        seq_timestamps = zip(sorted(self.ids(count)), timestamps)
        return self.delivered(
            [
                {"seq": seq, "requested_at": ts, **make_payload()}
                for seq, ts in seq_timestamps
            ]
        )

    def request(self, request_type, **values):
        return {
            "request_type": request_type,
            **dict(zip(values, self.holed(*values.values()))),
        }


def generate_edge_case_tables(seed):
    rng = RandomDataGenerator(seed)
    return _generate_bank_tables(rng) | _generate_shop_tables(rng)


def _generate_bank_tables(rng):
    choice = rng.choice
    with_nulls = rng.holed
    random_amount = rng.money
    random_fk = rng.pointer
    branch_ids, customer_ids, account_ids, transaction_ids = (
        rng.ids(count) for count in (12, 90, 70, 900)
    )

    def make_customer():
        email = choice(["", " ", "P", "p"]) + f"{rng.randrange(150)}@example.test"
        phone = choice(["", "0" * 16, *[f"555-{rng.randrange(120)}"] * 12])
        return with_nulls(
            choice(NAMES),
            choice(NAMES),
            email,
            phone,
            choice(["1 Elm", "1 ELM ", ""]),
            choice(DATES),
        )

    def make_account():
        account_type = choice(ACCOUNT_TYPES)
        status = choice(STATUSES)
        overdraft_limit = choice([None, 0, 500])
        return with_nulls(
            random_fk(customer_ids),
            account_type,
            random_amount(),
            status,
            choice(DATES),
            random_fk(branch_ids),
            overdraft_limit,
        )

    def make_transaction():
        return with_nulls(
            random_fk(account_ids),
            choice(DATES),
            random_amount(),
            choice(VALID_TRANSACTION_TYPES + INVALID_TRANSACTION_TYPES),
            choice(NOTES),
        )

    def make_posting():
        columns = (
            "account_id",
            "transaction_date",
            "amount",
            "transaction_type",
            "description",
        )
        row = dict(zip(columns, make_transaction()))
        if row["account_id"] == account_ids[0]:
            # A null or huge amount would determine the outcome of all later hot-account requests.
            row["amount"] = Decimal(rng.randrange(-500, 90_000)) / 100
        return row

    def make_change():
        amendment = rng.request(
            "amend_transaction",
            transaction_id=random_fk(transaction_ids[:40]),
            new_amount=random_amount(),
            requested_by=choice(NAMES),
        )
        overdraft = rng.request(
            "set_overdraft",
            account_id=random_fk(account_ids),
            new_limit=choice([1000.75, -100.75, 0.99]),
        )
        new_account = rng.request(
            "open_account",
            customer_id=random_fk(customer_ids),
            account_type=choice(ACCOUNT_TYPES),
            balance=choice([None, random_amount()]),
            account_status=choice(STATUSES),
            created_at=choice([None, *DATES]),
            omitted_columns=rng.sample(
                ["balance", "created_at", "Balance", None], choice([0, 1, 2])
            ),
        )
        return choice(
            [
                amendment,
                amendment,
                overdraft,
                new_account,
                amendment | {"request_type": "AMEND"},
            ]
        )

    return {
        "branches": [
            (
                key,
                *with_nulls(
                    choice(NAMES),
                    choice(NAMES[:4]),
                    choice(NAMES),
                    choice(["555"] * 9 + ["5" * 21]),
                ),
            )
            for key in branch_ids
        ],
        "bank_customers": [(key, *make_customer()) for key in customer_ids],
        "accounts": [(key, *make_account()) for key in account_ids],
        "bank_transactions": [(key, *make_transaction()) for key in transaction_ids],
        "posting_requests": rng.feed(400, make_posting),
        "bank_changes": rng.feed(400, make_change),
    }


def _generate_shop_tables(rng):
    choice = rng.choice
    with_nulls = rng.holed
    random_amount = rng.money
    random_fk = rng.pointer
    user_ids, supplier_ids, product_ids, order_ids, item_ids = (
        rng.ids(count) for count in (40, 9, 150, 200, 600)
    )

    def make_product():
        stock = choice([-2, 0, 3, 9, 10, 25, 60, 400])
        return with_nulls(
            choice(NAMES),
            choice(CATEGORIES),
            random_amount(),
            stock,
            random_fk(supplier_ids),
        )

    def make_shop_request():
        columns = ("product_name", "category", "price", "stock_quantity", "supplier_id")
        new_id = choice([random_fk(product_ids), 1000 + rng.randrange(20)])
        username = choice([*NAMES, *[f"user{rng.randrange(30)}"] * 12])
        deduction = rng.request("deduct_stock", order_id=random_fk(order_ids[1:]))
        new_customer = rng.request(
            "add_customer", username=username, email="new@example.test"
        )
        new_product = rng.request(
            "add_product", product_id=new_id, **dict(zip(columns, make_product()))
        )
        return choice([deduction, deduction, deduction, new_customer, new_product])

    quantities = [-1, 0, *[1, 2, 3, 7] * 6]
    return {
        "shop_users": [
            (key, *with_nulls(choice(NAMES[:6]), "old@example.test"))
            for key in user_ids
        ],
        "suppliers": [(key, *with_nulls(choice(NAMES))) for key in supplier_ids],
        "products": [(key, *make_product()) for key in product_ids],
        "shop_orders": rng.delivered(
            [
                with_nulls(key, random_fk(user_ids), choice(DATES))
                for key in order_ids + order_ids[:15]
            ]
        ),
        "order_items": rng.delivered(
            [
                (
                    key,
                    *with_nulls(
                        random_fk(order_ids),
                        random_fk(product_ids),
                        choice(quantities),
                        random_amount(),
                    ),
                )
                for key in item_ids
            ]
        ),
        "shop_requests": rng.feed(400, make_shop_request),
    }

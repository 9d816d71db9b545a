"""Small feeds covering edge cases. All names, contact details and malformed values are synthetic.

The feeds include nulls in every column, duplicate and orphaned ids, exact duplicate rows, sales
skewed towards one customer and one transaction id, one very large basket, rounding ties and
strings that CSV readers often misparse.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tillhouse.schemas import FEED_SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "\tTab",
    "end\N{NO-BREAK SPACE}",
    'say "hi", ok',
    "a\\",
    "two\r\nlines",
    "007",
    "é😀",
]
TIERS = ["Bronze", "Silver", "Gold", "gold", ""]
STATES = ["Kerala", "Delhi", "Gujarat", "Assam", " Delhi", "KERALA"]
PROMOTIONS = ["Spring", "No Promotion", 'The "Big", One', "spring", "Unused"]
BOUNDARY_DATES = [
    "2019-12-31",
    "2020-01-01",
    "2023-12-31",
    "2024-01-01",
    "2024-06-30",
    "2024-11-15",
    "2024-12-31",
]
BOUNDARY_IDS = [2**63 - 1, -(2**63), -1, 0]


def generate_edge_case_feeds(seed=7):
    """Return a list of row overrides for each feed, to pass to ``write_feeds``."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date():
        if rng.random() < 0.25:
            return date.fromisoformat(choice([*BOUNDARY_DATES, "2025-03-02"]))
        return date(2020, 1, 1) + timedelta(days=29 * rng.randrange(63))

    def random_id(upper_bound):
        return (
            choice(BOUNDARY_IDS)
            if rng.random() < 0.05
            else rng.randrange(1, upper_bound)
        )

    def random_amount(limit):
        return choice(
            [Decimal(rng.randrange(limit * 100)) / 100] * 6
            + [0, -50, Decimal("0.01"), 200, 50_000]
        )

    def inject_nulls(name, rows):
        columns = [
            column for column in FEED_SCHEMAS[name].names if column != "feed_seq"
        ]
        return [
            row | {column: None for column in columns if rng.random() < 0.04}
            for row in rows
        ]

    def inject_nulls_and_random_seq(name, rows):
        seq_numbers = rng.sample(range(-1000, 10**12), len(rows))
        return [
            row | {"feed_seq": seq}
            for row, seq in zip(inject_nulls(name, rows), seq_numbers)
        ]

    def make_sale():
        return {
            "src_txn_id": 77 if rng.random() < 0.2 else random_id(1200),
            "sale_date": random_date(),
            "sale_time": choice(["09:00:00", "18:30:00"]),
            "src_customer_id": 1 if rng.random() < 0.35 else random_id(70),
            "src_product_id": random_id(30),
            "src_store_id": random_id(28),
            "promotion_name": choice([*PROMOTIONS[:-1], "No Promotion", "Unlisted"]),
            "quantity": choice([1, 1, 1, 2, 5, 0, -1]),
            "unit_price": random_amount(900),
            "discount_pct": choice([0, 10, Decimal("12.5")]),
            "gross_revenue": random_amount(900_000),
            "standard_cost": random_amount(900),
            "gross_profit": random_amount(900) - 100,
            "channel": choice(["Counter", "Web", "Web ", ""]),
            "payment_method": choice(EDGE_CASE_STRINGS),
            "return_flag": choice([0] * 8 + [1, 2]),
            "etl_load_date": random_date(),
        }

    def make_basket(product_ids):
        basket_key = {
            k: v
            for k, v in make_sale().items()
            if k in ("src_store_id", "src_customer_id", "sale_date", "sale_time")
        }
        return [
            make_sale() | basket_key | {"src_product_id": product_id}
            for product_id in product_ids
        ]

    sales = [
        line
        for _ in range(450)
        for line in make_basket([random_id(30) for _ in range(choice([1, 1, 2, 3, 5]))])
    ]
    sales = inject_nulls("stg_sales", sales + make_basket(range(150)))
    for _ in range(250):
        sales.append(
            choice(sales)
            | choice(
                [
                    {},
                    {"etl_load_date": random_date()},
                    {"quantity": 3},
                    {"channel": None},
                ]
            )
        )

    customers = [
        {
            "src_customer_id": 1 if rng.random() < 0.2 else random_id(60),
            "full_name": choice(EDGE_CASE_STRINGS + ["x" * 120]),
            "email": choice(
                [" ", "User{}@example.invalid ", "user{}@example.invalid"]
            ).format(rng.randrange(90)),
            "phone": choice(
                [
                    "0000",
                    "0000",
                    "n/a",
                    f"+0 (0) {rng.randrange(70)}",
                    f"00{rng.randrange(70)}",
                ]
            ),
            "dob": date(1950, 1, 1) + timedelta(days=rng.randrange(30_000)),
            "gender": choice("FMfo"),
            "city": choice(EDGE_CASE_STRINGS),
            "state": choice(STATES),
            "registration_date": random_date() - timedelta(days=choice([0, 900, 1800])),
            "loyalty_tier": choice(TIERS),
            "annual_income_bracket": choice(["low", "high"]),
            "is_active": choice([1, 1, 1, 0]),
            "etl_load_date": random_date(),
        }
        for _ in range(130)
    ]
    products = [
        {
            "src_product_id": random_id(27),
            "product_name": choice(EDGE_CASE_STRINGS[:3]),
            "category": choice(EDGE_CASE_STRINGS + ["Toys", "toys"]),
            "subcategory": choice(["A", "B", "C", "a", ""]),
            "mrp": choice([0, Decimal("499.99"), 500, 5000, 25000, -8]),
            "standard_cost": random_amount(900),
            "launch_date": random_date(),
            "is_active": choice([1, 1, 1, 0]),
            "etl_load_date": random_date(),
        }
        for _ in range(60)
    ]
    stores = [
        {
            "src_store_id": random_id(26),
            "store_name": choice(EDGE_CASE_STRINGS[:5]),
            "store_format": choice(["Kiosk", "Mall"]),
            "city": choice(["Alpha", "Beta"]),
            "state": choice(STATES),
            "store_tier": choice(["Metro", "Rural"]),
            "area_sqft": choice([0, 800, 1000]),
            "opening_date": random_date(),
        }
        for _ in range(60)
    ]
    tier_changes = [
        {
            "src_customer_id": 1 if rng.random() < 0.35 else random_id(70),
            "loyalty_tier": choice(TIERS),
            "effective_date": random_date(),
            "etl_load_date": random_date(),
        }
        for _ in range(400)
    ]
    return {
        "stg_sales": sales,
        "stg_customers": inject_nulls_and_random_seq("stg_customers", customers),
        "stg_products": inject_nulls_and_random_seq("stg_products", products),
        "stg_stores": inject_nulls_and_random_seq("stg_stores", stores),
        "stg_promotions": [
            {"promotion_name": n, "discount_pct": 10 * i}
            for i, n in enumerate(PROMOTIONS * 2, 1)
        ],
        "stg_tier_changes": inject_nulls_and_random_seq(
            "stg_tier_changes", tier_changes
        ),
    }

"""A small synthetic shop dataset with a high rate of edge cases and data quality issues.

Values come from small pools so that nulls, ties, duplicates, orphaned keys and late or updated rows occur together.
"""

import random
from datetime import datetime, timedelta

EXPORT_DATES = ["2022-09-01", "2023-02-28", "2023-03-01", "2023-03-13", "2023-11-06"]
# Covers New York's daylight saving time gaps and overlap, and both sides of midnight.
TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 15),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 27, 12),
    datetime(2023, 3, 12, 1, 45),
    datetime(2023, 3, 12, 2, 30, 0, 120000),
    datetime(2023, 10, 1),
    datetime(2023, 11, 5, 1, 30),
]
TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0.5, 1800, 1800.000001, 3600, 86400, 2 * 86400, -3600, 9 * 86400)
]
PRICES = [
    "0.00",
    "-12.50",
    "10.00",
    "10.00",
    "10.00",
    "30.00",
    "30.01",
    "3.33",
    "25.00",
    "12345678.90",
]
STATES = ["VQ", "vq", "KR", "KR ", "", "ZL"]
CATEGORIES = [
    "sinos",
    "Sinos ",
    "patins",
    "pc_gamer",
    "carimbos",
    "tintas",
    "",
    "～",
    "\U0001f4e6",
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick_or_null(pool):
        return None if rng.random() < 0.12 else rng.choice(pool)

    def make_ids(prefix, count):
        return [f"{prefix}{i}" for i in range(count)]

    def jitter_timestamp(timestamp):
        return pick_or_null([timestamp + offset for offset in TIME_OFFSETS])

    def add_duplicates(rows):
        return [row for row in rows for _ in range(rng.choice([1, 1, 1, 2, 3]))]

    def make_export_rows(key, make_row):
        """Generate rows for one key across exports: unchanged, updated in one column, or reverted."""
        base_row, rows = make_row(), []
        for export_date in rng.sample(EXPORT_DATES, rng.choice([1, 1, 2, 3, 5])):
            update = (
                dict([rng.choice(list(make_row().items()))])
                if rng.random() < 0.5
                else {}
            )
            rows.append({**key, **base_row, **update, "export_date": export_date})
        return add_duplicates(rows)

    def make_order():
        timestamp = rng.choice(TIMESTAMPS)
        return {
            "customer_id": pick_or_null(make_ids("c", 17)),
            "order_status": pick_or_null(
                [
                    "delivered",
                    "DELIVERED",
                    "delivered ",
                    "canceled",
                    "Unavailable",
                    "shipped",
                ]
            ),
            "order_purchase_timestamp": jitter_timestamp(timestamp),
            "order_approved_at": jitter_timestamp(timestamp),
            "order_delivered_carrier_date": jitter_timestamp(timestamp),
            "order_delivered_customer_date": jitter_timestamp(timestamp),
            "order_estimated_delivery_date": jitter_timestamp(timestamp),
        }

    def make_order_item():
        return {
            "product_id": pick_or_null(make_ids("p", 32) + ["p0", "p1"] * 8),
            "seller_id": pick_or_null(make_ids("s", 8) + ["s0"] * 5),
            "shipping_limit_date": jitter_timestamp(rng.choice(TIMESTAMPS)),
            "price": pick_or_null(PRICES),
            "freight_value": pick_or_null(["0.00", "0.00", "20.00"]),
        }

    def make_payment():
        return {
            "payment_type": pick_or_null(["credit_card", "Credit_Card", "voucher", ""]),
            "payment_installments": pick_or_null([0, 1, 3]),
            "payment_value": pick_or_null(PRICES),
        }

    def make_review():
        return {
            "review_score": pick_or_null([0, 1, 2, 3, 4, 5, 5, 10]),
            "review_comment_title": pick_or_null(["", " ", "Bom"]),
            "review_comment_message": pick_or_null(
                ["", "  ", 'a "b",\r\nc\\', "ruim \U0001f4e6", "bom bom"]
            ),
            "review_creation_date": pick_or_null(TIMESTAMPS),
            "review_answer_timestamp": jitter_timestamp(rng.choice(TIMESTAMPS)),
        }

    def make_child_rows(sequence_column, counts, make_row):
        keys = [
            {"order_id": order_id, sequence_column: n + 1}
            for order_id in make_ids("o", 90)
            for n in range(rng.choice(counts))
        ]
        return [row for key in keys for row in make_export_rows(key, make_row)]

    def make_address(prefix):
        return {
            f"{prefix}_zip_code_prefix": pick_or_null(["01000", "1000", "34445", "x"]),
            f"{prefix}_city": pick_or_null(
                ["ralu", "Ralu ", "rlu", "ralu-sul", "", "?"]
            ),
            f"{prefix}_state": pick_or_null(STATES),
        }

    def make_product_attributes():
        names = [
            "name_lenght",
            "description_lenght",
            "photos_qty",
            "weight_g",
            "length_cm",
            "height_cm",
            "width_cm",
        ]
        return {
            f"product_{name}": pick_or_null([0, -1, 7, 40, 2_000_000_000])
            for name in names
        }

    review_keys = sorted(
        {
            (rng.choice(make_ids("r", 70)), rng.choice(make_ids("o", 90)))
            for _ in range(110)
        }
    )
    translations = [
        ("sinos", "bells"),
        ("sinos", "bells"),
        ("patins", "skates"),
        ("patins", "roller_skates"),
    ]
    translations += [("carimbos", None), (None, "other"), ("pc_gamer", "gaming")]
    return {
        "customers": add_duplicates(
            {
                "customer_id": customer_id,
                "customer_unique_id": pick_or_null(make_ids("u", 14)),
                **make_address("customer"),
            }
            for customer_id in make_ids("c", 15)
        ),
        "sellers": add_duplicates(
            {"seller_id": pick_or_null(make_ids("s", 6)), **make_address("seller")}
            for _ in range(12)
        )
        + [
            {"seller_id": "s1", "seller_city": "ralu-sul", "seller_state": "ZL"},
            {"seller_id": "s1", "seller_city": "ralu", "seller_state": "sul-ZL"},
        ],
        "products": add_duplicates(
            {
                "product_id": product_id,
                "product_category_name": pick_or_null(CATEGORIES + ["sinos"] * 9),
                **make_product_attributes(),
            }
            for product_id in make_ids("p", 30)
        ),
        "product_category_name_translation": [
            {"product_category_name": name, "product_category_name_english": english}
            for name, english in translations
        ],
        "orders": [
            row
            for order_id in make_ids("o", 80)
            for row in make_export_rows({"order_id": order_id}, make_order)
        ],
        "order_items": make_child_rows(
            "order_item_id", [0, 1, 1, 2, 3, 11], make_order_item
        ),
        "order_payments": make_child_rows(
            "payment_sequential", [0, 1, 1, 3], make_payment
        ),
        "order_reviews": [
            row
            for r, o in review_keys
            for row in make_export_rows({"review_id": r, "order_id": o}, make_review)
        ],
    }

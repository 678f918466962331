"""Generate random, synthetic shop data that guarantees only the key constraints.

The data has nulls in all other columns, orphaned foreign keys, duplicate deliveries, ties, month boundaries, date gaps
and maximum amounts. It is skewed: one customer, product and order each get a third of the references to their table.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.shops import at
from tillbook.schema import TABLES

HOT_ID = 7
MAX_AMOUNT = Decimal("999999999999.99")

# Deliberately corrupted or borderline CSV fields.
EDGE_CASE_FIELDS = (
    "",
    '""',
    "0",
    "-1",
    "1",
    "007",
    "999",
    " 1",
    "1e3",
    "-0.004",
    "2.005",
    "2147483648",
    "9223372036854775808",
    "999999999999.995",
    '"3"',
    '"a,b"',
    "a,b",
    '"open',
    'in"side',
    '"shut"after',
    "tRUE",
    "Completed",
    "cancelled",
    "2025-02-29 10:00:00+00:00",
    "2024-02-29 23:59:59.999999-11:30",
    "2024-03-01 10:00:00.1234567+00:00",
    "2024-03-01T10:00:00+00:00",
    "2024-03-01 10:00:00",
)


class MessyShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        items = self.many(2400, self.order_item, "order_item_id")
        returns = self.many(150, self.a_return, "return_id")
        return {
            "customers": self.many(120, self.customer, "customer_id"),
            "categories": self.many(8, self.category, "category_id"),
            "products": self.many(40, self.product, "product_id"),
            "orders": [
                (
                    order | {"status": "completed"}
                    if order["order_id"] == HOT_ID
                    else order
                )
                for order in self.many(500, self.order, "order_id")
            ],
            "order_items": items,
            "payments": self.redelivered(self.many(900, self.payment, "payment_id")),
            "returns": returns,
            "return_items": self.many(
                300, lambda: self.return_item(returns, items), "return_item_id"
            ),
            "checkout_lines": self.redelivered(
                self.many(400, self.checkout_line, "order_item_id", "order_id")
            ),
            "return_requests": self.redelivered(
                self.many(
                    600,
                    lambda: self.return_request(items),
                    "return_item_id",
                    "order_id",
                )
            ),
            "order_changes": self.redelivered(
                self.many(
                    900,
                    self.order_change,
                    "change_id",
                    "order_id",
                    "op",
                    "updated_at",
                    "received_at",
                )
            ),
            "csv_lines": self.csv_lines(),
        }

    def many(self, count: int, make_row, key: str, *non_nullable: str) -> list[dict]:
        def inject_nulls(row: dict) -> dict:
            return {
                name: value
                for name, value in row.items()
                if name in non_nullable or self.random.random() > 0.06
            }

        return [
            inject_nulls(make_row()) | {key: row_id} for row_id in range(-2, count - 2)
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.random.sample(rows, 30) + [rows[5]] * (len(rows) // 2)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def pick(self, *values):
        return self.random.choice(values)

    def id_below(self, limit: int) -> int:
        return self.pick(HOT_ID, *(self.random.randrange(-2, limit) for _ in range(2)))

    def money(self) -> Decimal:
        if self.random.random() < 0.004:
            return MAX_AMOUNT
        return (
            Decimal(
                self.pick(
                    0, 1, -250, 1000, 1001, 1002, *self.random.sample(range(9000), 8)
                )
            )
            / 100
        )

    def rate(self) -> Decimal:
        return (
            Decimal(
                self.pick(
                    0, -500, 5000, 10_000, 15_000, *self.random.sample(range(10_000), 6)
                )
            )
            / 10_000
        )

    def quantity(self) -> int:
        return (
            2**31 - 1
            if self.random.random() < 0.004
            else self.pick(-1, 0, 1, 1, 1, 2, 2, 3, 20)
        )

    def time(self):
        month = self.pick(
            "2024-11",
            "2024-12",
            "2025-01",
            "2025-06",
            "2025-07",
            "2025-10",
            "2025-12",
            "2026-01",
        )
        offset = timedelta(
            days=self.pick(0, 0, 1, 30, self.random.randrange(28)),
            microseconds=self.pick(-1, 0, 0, 1),
        )
        return at(f"{month}-01") + offset

    def spelling(self, text: str) -> str:
        return self.pick(
            text,
            text,
            text.upper(),
            f" {text} ",
            f"{text}\t",
            self.pick("", " ", f'"{text}",\r\n\\'),
        )

    def customer(self) -> dict:
        return {
            "full_name": self.spelling(f"Zoë {self.random.randrange(25)}"),
            "email": self.spelling(f"buyer{self.id_below(60)}@shop.example"),
            "city": self.spelling(self.pick("Northam", "Southam")),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def category(self) -> dict:
        return {
            "category_name": self.pick("Tea", "Tea", "tea ", "Éclairs", "Maps", None),
            "created_at": self.time(),
        }

    def product(self) -> dict:
        return {
            "category_id": self.pick(
                1, self.random.randrange(-2, 7), self.random.randrange(-2, 7)
            ),
            "sku": f"S{self.random.randrange(200)}",
            "product_name": self.spelling("Thing 🧩"),
            "unit_cost": self.money(),
            "list_price": self.money(),
            "is_active": self.pick(True, True, False),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def order_header(self) -> dict:
        return {
            "customer_id": self.id_below(130),
            "order_date": self.time(),
            "status": self.pick(
                *["completed"] * 8, "cancelled", "cancelled", "Completed", "deleted"
            ),
            "channel": self.pick("web", "web", "app", "app", "WEB", ""),
            "shipping_fee": self.money(),
            "created_at": self.time(),
        }

    def order(self) -> dict:
        totals = {
            name: self.money()
            for name in ("items_subtotal", "discount_total", "order_total")
        }
        return self.order_header() | totals | {"updated_at": self.time()}

    def order_item(self) -> dict:
        return {
            "order_id": self.id_below(520),
            "product_id": self.id_below(self.pick(5, 44)),
            "quantity": self.quantity(),
            "unit_price": self.money(),
            "discount_amount": self.pick(0, 0, Decimal("0.50"), self.money()),
            "created_at": self.time(),
        }

    def payment(self) -> dict:
        return {
            "order_id": self.id_below(520),
            "method": self.pick("cod", "card", "wallet", "iou"),
            "status": self.pick(
                "captured",
                "captured",
                "captured",
                "authorized",
                "failed",
                "refunded",
                "Captured",
            ),
            "paid_amount": self.money(),
            "paid_at": self.time(),
            "provider_txn_id": self.pick("", "made-up"),
            "created_at": self.time(),
        }

    def a_return(self) -> dict:
        return {
            "order_id": self.id_below(520),
            "status": self.pick("requested", "rejected", "refunded", "lost"),
            "return_date": self.time(),
            "reason": self.spelling(self.pick("Too small", "Abîmé")),
            "refund_amount": self.money(),
            "created_at": self.time(),
        }

    def return_item(self, returns: list[dict], items: list[dict]) -> dict:
        parent = self.pick(returns[HOT_ID], *self.random.sample(returns, 2))
        candidate_items = [
            item for item in items if item.get("order_id") == parent.get("order_id")
        ] or items
        return {
            "return_id": self.pick(*[parent["return_id"]] * 9, 9999),
            "order_item_id": self.pick(
                *[self.pick(*candidate_items)["order_item_id"]] * 4, self.id_below(2500)
            ),
            "quantity": self.quantity(),
            "refund_amount": self.pick(parent.get("refund_amount"), self.money()),
        }

    def checkout_line(self) -> dict:
        return self.order_header() | {
            "order_id": self.pick(*[self.id_below(120)] * 19, 12_345_678_901),
            "product_id": self.id_below(44),
            "quantity": self.quantity(),
            "price_factor": self.rate(),
            "discount_rate": self.rate(),
            "pay_method": self.pick("cod", "card"),
            "pay_status": self.pick("captured", "authorized", "failed", "Failed"),
            "pay_delay_seconds": self.pick(-5, 0, 86_400 * 200, 2**31 - 1),
        }

    def return_request(self, items: list[dict]) -> dict:
        item = self.pick(*items)
        return {
            "order_id": self.pick(
                *[item.get("order_id", HOT_ID)] * 9, self.id_below(520)
            ),
            "order_item_id": item["order_item_id"],
            "quantity": self.quantity(),
            "return_id": self.pick(None, self.random.randrange(400)),
            "refund_share": self.rate(),
            "delay_days": self.pick(-1, 3, 200),
            "reason": self.spelling("Too small"),
        }

    def order_change(self) -> dict:
        op = self.pick("insert", "update", "update", "delete")
        change = {"op": op, "order_id": self.id_below(540), "received_at": self.time()}
        return change | (
            {"updated_at": self.time()} if op == "delete" else self.order()
        )

    def csv_lines(self) -> list[dict]:
        """Generate lines for exports that are clean, lightly or heavily corrupted, or missing one or all tables."""
        exports = [
            self.corrupted(self.clean_export(), num_errors)
            for num_errors in (0, 0, *[1, 2] * 6, 150, 0)
        ]
        exports[1] |= {
            "returns.csv": [],
            "return_items.csv": [],
            "notes.txt": [["not", "a", "table"]],
        }
        del exports[-1]["payments.csv"]
        exports.append({"notes.txt": []})
        return [
            {
                "export_id": export_id,
                "file_name": name,
                "line_no": line_no,
                "line_text": ",".join(record),
            }
            for export_id, files in enumerate(exports)
            for name, records in files.items()
            for line_no, record in enumerate([["header"], *records], start=1)
        ]

    def clean_export(self) -> dict[str, list[list[str]]]:
        def rand_ts() -> str:
            return (
                self.time()
                .isoformat(" ")
                .replace("+00:00", self.pick("+00:00", "+07:00", "-03:30"))
            )

        def rand_amount() -> str:
            return self.pick("12", "12.5", "7.005", '"30.10"')

        def get_status(order_id: int) -> str:
            return "cancelled" if order_id % 5 == 0 else "completed"

        records = {
            "customers": [
                [n, '"Lee, ""Jo"""', f"{n}@shop.example", '""', rand_ts(), rand_ts()]
                for n in range(12)
            ],
            "categories": [[n, f"Café {n}", rand_ts()] for n in range(6)],
            "products": [
                [
                    n,
                    n % 6,
                    f"S{n}",
                    " Mug ",
                    rand_amount(),
                    rand_amount(),
                    "True",
                    rand_ts(),
                    rand_ts(),
                ]
                for n in range(20)
            ],
            "orders": [
                [
                    n,
                    n % 12,
                    rand_ts(),
                    get_status(n),
                    "web",
                    *[rand_amount()] * 4,
                    rand_ts(),
                    rand_ts(),
                ]
                for n in range(40)
            ],
            "order_items": [
                [n, n % 40, n % 20, 2, rand_amount(), "0.5", rand_ts()]
                for n in range(80)
            ],
            "payments": [
                [n, n % 40, "cod", "captured", rand_amount(), rand_ts(), "", rand_ts()]
                for n in range(50)
            ],
            "returns": [
                [n, n, "refunded", rand_ts(), "Torn", rand_amount(), rand_ts()]
                for n in range(30)
                if n % 5
            ],
            "return_items": [[n, n, n, 1, rand_amount()] for n in range(30) if n % 5],
        }
        return {
            f"{name}.csv": [list(map(str, record)) for record in records[name]]
            for name in TABLES
        }

    def corrupted(
        self, files: dict[str, list[list[str]]], num_errors: int
    ) -> dict[str, list[list[str]]]:
        for _ in range(num_errors):
            (records,) = self.random.choices(
                list(files.values()), weights=[len(file) for file in files.values()]
            )
            record = self.pick(*records)
            if self.random.random() < 0.2:
                records.append(self.pick(list(record), list(record), [""]))
            else:
                record[self.random.randrange(len(record))] = self.pick(
                    *EDGE_CASE_FIELDS
                )
        return files

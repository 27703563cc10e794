"""Small test datasets. All names, prices and users are synthetic."""

import random
from datetime import date, datetime, timedelta

from deedflow.clock import EXTRACT_CLOCK
from deedflow.model import SCHEMAS
from tests.support import Rows

NOW = EXTRACT_CLOCK.now
TODAY = EXTRACT_CLOCK.today
MANAGER = 1
BUYER = 2
DIRECTOR = 3
ACCOUNTANT = 4
GUEST = 5
STRANGER = 99


def table(name: str, *rows: tuple) -> Rows:
    """Build rows from tuples in schema column order, filling missing trailing values with null."""
    columns = SCHEMAS[name].names
    return [dict.fromkeys(columns) | dict(zip(columns, row)) for row in rows]


def command(
    cmd_id: int, model: str, verb: str, user_id: int = MANAGER, **values
) -> dict:
    return table("commands", (cmd_id, cmd_id, NOW, user_id, model, verb))[0] | values


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_access_policy() -> dict[str, Rows]:
    """Build access control tables in which managers have full access and buyers can make offers.

    The implied groups include a transitive chain and a cycle.
    """
    return {
        "user_groups": table(
            "user_groups",
            (MANAGER, 1, "manager"),
            (BUYER, 2, "buyer"),
            (BUYER, 3, "user"),
            (DIRECTOR, 77, "director"),
            (ACCOUNTANT, 1, "accountant"),
            (GUEST, 2, "Manager"),
            (GUEST, 2, "porter"),
        ),
        "group_implied": table(
            "group_implied",
            ("manager", "user"),
            ("buyer", "user"),
            ("director", "head"),
            ("head", "manager"),
            ("porter", "desk"),
            ("desk", "porter"),
            ("user", "user"),
        ),
        "access_rights": table(
            "access_rights",
            *(
                (model, "manager", True, True, True, True)
                for model in ("property", "offer", "property_type")
            ),
            ("report", "manager", True, True),
            ("property", "buyer", True, False, False, False),
            ("offer", "buyer", True, True, None, False),
            ("offer", "buyer", False, False, True, False),
            ("property", "accountant", True),
            ("property", "accountant", True),
            ("property", "desk", True),
        ),
        "record_rules": table(
            "record_rules",
            ("property", "manager", "true", True),
            ("property", "head", "state = 'new'", True),
            ("property", "buyer", "state = 'new'", False, True),
            ("property", "accountant", "state = 'sold'", True),
            ("property", "accountant", "state = 'sold'", True),
            ("property", "accountant", "state = 'canceled'", True),
            ("property", "accountant", None, None),
            ("property", "desk", "1 = 1", True),
        ),
    }


def village(*commands: dict) -> dict[str, Rows]:
    """Build a six-listing dataset small enough to compute expected results by hand."""
    return make_access_policy() | {
        "property_types": table(
            "property_types", (1, "House"), (2, "Apartment"), (3, "House"), (4, "Land")
        ),
        "partners": table("partners", (1, "First Buyer"), (2, "Second Buyer")),
        "listings": table(
            "listings",
            (
                1,
                "River Villa",
                1000.0,
                None,
                "new",
                1,
                4,
                True,
                None,
                at("2024-01-10"),
                at("2024-01-10"),
            ),
            (
                2,
                "City Flat",
                2000.0,
                1900.0,
                "sold",
                2,
                2,
                False,
                1,
                at("2024-01-20"),
                at("2024-02-01 12:00"),
            ),
            (
                3,
                "Garden villa",
                1000.0,
                901.0,
                "sold",
                3,
                3,
                True,
                2,
                at("2024-02-20 18:00"),
                at("2024-02-29 18:00"),
            ),
            (
                4,
                "Hill Plot",
                500.0,
                None,
                "canceled",
                None,
                0,
                False,
                None,
                at("2024-02-29 20:00"),
                at("2024-03-02"),
            ),
            (
                5,
                "Loft",
                800.0,
                None,
                "sold",
                2,
                1,
                False,
                None,
                at("2024-03-01"),
                at("2024-03-05"),
            ),
            (
                6,
                "Studio",
                600.0,
                None,
                "new",
                2,
                1,
                False,
                None,
                at("2024-03-10"),
                at("2024-03-10"),
            ),
        ),
        "offers": table(
            "offers",
            (1, 1, 1, 900.0, None, 7, date(2024, 3, 15)),
            (2, 1, 2, 899.0, None, 7, date(2024, 3, 14)),
            (3, 1, 2, 1200.0, "expired", 7, date(2024, 2, 1)),
            (4, 2, 1, 1900.0, "accepted", 7, date(2024, 2, 3)),
            (5, 2, 2, 2100.0, "refused", 7, date(2024, 2, 3)),
            (6, 3, 2, 901.0, "accepted", 7, date(2024, 3, 3)),
            (7, 4, 1, 500.0, None, 7, None),
            (8, 6, 1, 0.0, None, 7, date(2024, 3, 20)),
        ),
        "invoices": table(
            "invoices",
            (
                1,
                1,
                "out_invoice",
                "posted",
                date(2024, 2, 1),
                date(2024, 2, 1),
                1900.0,
                1900.0,
            ),
            (2, 2, "out_invoice", "posted", None, date(2024, 3, 1), None, 901.0),
        ),
        "commands": list(commands),
        "listing_changes": [],
        "offer_changes": [],
    }


class _DenseRowGenerator:
    """Generates low-cardinality rows, so ties, nulls, boundary values and dangling foreign keys are common."""

    # Month boundaries in UTC and local time, an interval of exactly 180 days, and a time in a daylight saving gap.
    TIMES = [
        *map(
            at,
            (
                "2023-03-31 17:00",
                "2023-09-02 17:00",
                "2023-09-02 16:59:59.999999",
                "2023-12-31 23:30",
            ),
        ),
        *map(
            at,
            (
                "2024-02-29 16:59:59.999999",
                "2024-02-29 17:00",
                "2024-03-01",
                "2024-03-10 02:30",
                "2024-04-02",
            ),
        ),
    ]
    DAYS = [
        date(2023, 3, 31),
        date(2023, 4, 1),
        TODAY - timedelta(1),
        TODAY,
        TODAY + timedelta(20),
        None,
    ]
    PRICES = [100.0, 100.0, 90.0, 89.0, 110.0, 120.0, 95.5, 13.0, 11.7, 0.0, -0.0, -5.0]
    NAMES = [
        "Quiet Villa",
        "Quiet Villa",
        "quiet  CĂN HỘ",
        "căn hộ 50%",
        "Loft\n'2'",
        "",
    ]

    def __init__(self, seed: int, listings: int, offers: int) -> None:
        self.random = random.Random(seed)
        self.listings = listings
        self.offers = offers

    def pick(self, *values):
        return self.random.choice(values)

    def key(self, max_id: int) -> int:
        """Return a skewed foreign key: about a third reference the same row, and some match no row."""
        return 2 if self.random.random() < 1 / 3 else self.random.randint(1, max_id + 1)

    def time(self) -> datetime | None:
        return self.pick(
            *self.TIMES, None, NOW - timedelta(hours=self.random.randrange(9000))
        )

    def listing(self, id_: int) -> tuple:
        return (
            id_,
            self.pick(*self.NAMES),
            self.pick(*self.PRICES),
            self.pick(*self.PRICES, None, None, None),
            self.pick(
                "new", "new", "new", "sold", "sold", "canceled", "canceled", "Sold"
            ),
            self.pick(1, 1, 1, 1, 2, 3, 4, 5, 66, None),
            self.pick(2, 2, 2, 3, None),
            self.pick(True, False, None),
            self.pick(self.key(self.listings), self.key(self.listings), None),
            self.time(),
            self.time(),
        )

    def offer(self, id_: int) -> tuple:
        status = self.pick(
            None, None, None, None, None, "accepted", "refused", "expired", ""
        )
        values = (
            self.pick(*self.PRICES),
            status,
            self.pick(7, 0, -2, None),
            self.pick(*self.DAYS),
        )
        return (
            id_,
            self.key(self.listings),
            self.key(12),
            *values,
            self.time(),
            self.time(),
        )

    def invoice(self, id_: int) -> tuple:
        move_type = self.pick("out_invoice", "out_invoice", "out_refund", "entry", None)
        dates = self.pick(*self.DAYS), self.pick(*self.DAYS)
        amounts = self.pick(100.0, -100.0, 0.0, None), self.pick(90.0, None)
        return (
            id_,
            self.pick(self.key(12), None),
            move_type,
            self.pick("posted", "posted", "draft", None),
            *dates,
            *amounts,
        )

    def log(self, table_name: str, make_row, max_id: int) -> Rows:
        rows = []
        for change_id in range(2**40, 2**40 + 2 * max_id):
            values = make_row(self.key(max_id + 5))
            values = (
                values[0],
                *(
                    None if self.random.random() < 0.05 else value
                    for value in values[1:]
                ),
            )
            op = self.pick("insert", "update", "update", "Delete", "delete")
            changed_at = NOW + timedelta(hours=self.random.randrange(60))
            rows += table(
                table_name,
                (change_id, op, changed_at, *values[: 1 if op == "delete" else None]),
            )
        return self.redelivered(rows)

    def command(self, cmd_id: int) -> dict:
        model, verb = self.random.choices(*zip(*_COMMAND_WEIGHTS.items()))[0]
        listing = table("listings", self.listing(0))[0]
        offer = table("offers", self.offer(0))[0]
        values = {
            name: value
            for name, value in (listing | offer).items()
            if name in SCHEMAS["commands"].names
        }
        values["offer_id"] = self.key(self.offers)
        if verb == "unlink":
            values["property_id"] = self.random.randint(3, self.listings + 1)
            values["offer_id"] = self.random.randint(3, self.offers + 1)
        fields = [
            name for name in (offer if model == "offer" else listing) if name in values
        ]
        values["set_cols"] = self.random.sample(
            [*fields, "colour", None], self.pick(0, 1, 1, 2, 2, 3)
        )
        values = {
            name: None if self.random.random() < 0.04 else value
            for name, value in values.items()
        }
        user_id = self.pick(
            MANAGER,
            MANAGER,
            DIRECTOR,
            DIRECTOR,
            BUYER,
            self.pick(BUYER, BUYER, GUEST, STRANGER),
        )
        metadata = {
            "request_id": cmd_id // 20 * 10 + self.pick(0, 1, 2),
            "issued_at": self.pick(*self.TIMES),
        }
        return command(cmd_id, model, verb, user_id, **values, **metadata)

    def redelivered(self, rows: Rows) -> Rows:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))


# Relative sampling weight of each command type.
_COMMAND_WEIGHTS = {
    ("property", "create"): 5,
    ("property", "write"): 30,
    ("property", "copy"): 4,
    ("property", "sell"): 2,
    ("property", "cancel"): 4,
    ("property", "unlink"): 1.5,
    ("offer", "create"): 8,
    ("offer", "write"): 30,
    ("offer", "copy"): 4,
    ("offer", "accept"): 14,
    ("offer", "refuse"): 2,
    ("offer", "unlink"): 2,
    ("property_type", "create"): 1,
    ("property_type", "write"): 4,
    ("property_type", "unlink"): 0.5,
    ("property_type", "copy"): 0.3,
    ("property", "accept"): 0.3,
    ("report", "write"): 0.3,
}


def make_dense_market(
    seed: int, listings: int = 90, offers: int = 300, commands: int = 1500
) -> dict[str, Rows]:
    """Generate random tables of dirty data in which many offers, commands and changes target a few records."""
    generator = _DenseRowGenerator(seed, listings, offers)
    return make_access_policy() | {
        "property_types": table(
            "property_types",
            *enumerate(["House", "House", "", "Unknown", "house ", "Barn"], 1),
        ),
        "partners": table(
            "partners",
            *((id_, generator.pick("Buyer", "", None)) for id_ in (*range(1, 13), 40)),
        ),
        "listings": table("listings", *map(generator.listing, range(1, listings + 1))),
        "offers": table("offers", *map(generator.offer, range(1, offers + 1))),
        "invoices": table("invoices", *map(generator.invoice, range(1, listings + 1))),
        "commands": generator.redelivered(
            [generator.command(cmd_id) for cmd_id in range(-20, commands - 20)]
        ),
        "listing_changes": generator.log(
            "listing_changes", generator.listing, listings
        ),
        "offer_changes": generator.log("offer_changes", generator.offer, offers),
    }

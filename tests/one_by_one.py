"""Reference model that applies commands sequentially to in-memory tables. The batch jobs must match its results."""

from copy import deepcopy
from datetime import timedelta

from tests.samples import NOW, TODAY
from tests.support import Rows

TABLE_BY_MODEL = {
    "property": "listings",
    "offer": "offers",
    "property_type": "property_types",
}
FIELDS = {
    "property": (
        "name",
        "expected_price",
        "selling_price",
        "state",
        "property_type_id",
        "bedrooms",
        "garden",
    ),
    "offer": ("property_id", "partner_id", "price", "status", "validity", "deadline"),
    "property_type": ("name",),
}
_FLAGS = {
    "create": "perm_create",
    "copy": "perm_create",
    "write": "perm_write",
    "unlink": "perm_unlink",
}


class Rejected(Exception):
    pass


def _require(condition, reason: str) -> None:
    if not condition:
        raise Rejected(reason)


def _check_floor(listing: dict) -> None:
    price = listing["selling_price"]
    _require(not price or price >= 0.9 * listing["expected_price"], "below_price_floor")


def distinct_commands(tables: dict[str, Rows], cmd_types=None) -> Rows:
    by_id = {
        c["cmd_id"]: c
        for c in tables["commands"]
        if cmd_types is None or (c["model"], c["verb"]) in cmd_types
    }
    return [by_id[cmd_id] for cmd_id in sorted(by_id)]


class Market:
    """In-memory reference implementation of the market commands.

    ``new_ids`` maps each command ID to the ID of the row it creates, since any unused ID would be valid.
    """

    def __init__(self, tables: dict[str, Rows], new_ids: dict[int, int]) -> None:
        self.source, self.new_ids = tables, new_ids
        table_names = (
            *TABLE_BY_MODEL.values(),
            "partners",
            "invoices",
            "invoice_lines",
        )
        self.rows = {
            name: {row["id"]: row for row in deepcopy(tables.get(name, []))}
            for name in table_names
        }
        self.listings, self.offers, self.types = (
            self.rows[name] for name in TABLE_BY_MODEL.values()
        )
        self.memberships = {}
        for row in tables["user_groups"]:
            self.memberships.setdefault(row["user_id"], []).append(row)

    def apply(self, cmd: dict) -> str | None:
        """Apply one command and return its rejection reason, or None on success."""
        try:
            self._authorize(cmd)
            handler = getattr(self, f"_{cmd['verb']}_{cmd['model']}", None)
            _require(handler, "unknown_action")
            handler(cmd)
        except Rejected as rejection:
            return str(rejection)
        return None

    def apply_request(self, cmds: Rows) -> tuple[int | None, str | None]:
        """Apply offer acceptances atomically and return the first failure, if any."""
        claimed_listing_ids = set()
        for cmd in cmds:
            try:
                self._authorize(cmd)
                claimed_listing_ids.add(
                    self._check_acceptance(cmd, claimed_listing_ids)[1]["id"]
                )
            except Rejected as rejection:
                return cmd["cmd_id"], str(rejection)
        for cmd in cmds:
            self._accept_offer(cmd)
        return None, None

    def apply_transaction(self, cmds: Rows) -> tuple[int | None, str | None]:
        """Apply commands of any type atomically. If one fails, roll back and return that failure."""
        snapshot = {
            name: {key: dict(row) for key, row in rows.items()}
            for name, rows in self.rows.items()
            if cmds[1:]
        }
        for cmd in cmds:
            if reason := self.apply(cmd):
                for name, rows in snapshot.items():
                    self.rows[name].clear()
                    self.rows[name].update(rows)
                return cmd["cmd_id"], reason
        return None, None

    def _groups(self, cmd: dict) -> set[str]:
        groups = {row["group_name"] for row in self.memberships.get(cmd["user_id"], [])}
        while (
            implied := {
                r["implied_group"]
                for r in self.source["group_implied"]
                if r["group_name"] in groups
            }
            - groups
        ):
            groups |= implied
        return groups

    def _authorize(self, cmd: dict) -> None:
        model = cmd["model"]
        verb = cmd["verb"]
        groups = self._groups(cmd)
        if model == "offer" and verb in ("accept", "refuse"):
            return _require("manager" in groups, "not_manager")
        perm = (
            "perm_write"
            if model == "property" and verb in ("sell", "cancel")
            else _FLAGS.get(verb)
        )
        _require(perm, "unknown_action")
        grants = (
            r[perm]
            for r in self.source["access_rights"]
            if r["model"] == model and r["group_name"] in groups
        )
        return _require(any(grants), "access_denied")

    def _target(self, cmd: dict) -> dict:
        row = self.rows[TABLE_BY_MODEL[cmd["model"]]].get(cmd[f"{cmd['model']}_id"])
        _require(row, "not_found")
        return row

    def _insert(self, table: str, cmd: dict, row: dict) -> int:
        new_id = self.new_ids[cmd["cmd_id"]]
        assert new_id is not None and new_id not in self.rows[table], cmd
        self.rows[table][new_id] = row | {"id": new_id}
        return new_id

    @staticmethod
    def _written(cmd: dict) -> dict:
        return {
            field: cmd[field]
            for field in FIELDS[cmd["model"]]
            if field in (cmd["set_cols"] or [])
        }

    def _check_listing(self, values: dict) -> None:
        _require(
            all(
                values.get(f, "") is not None
                for f in ("name", "expected_price", "state")
            ),
            "missing_required",
        )
        _require(
            values.get("state", "new") in ("new", "sold", "canceled"), "invalid_value"
        )
        _require(
            values.get("property_type_id") in (None, *self.types), "unknown_reference"
        )

    def _add_listing(self, cmd: dict, values: dict) -> None:
        self._check_listing(values)
        _check_floor(values)
        self._insert(
            "listings",
            cmd,
            values | {"invoice_id": None, "create_date": NOW, "write_date": NOW},
        )

    def _create_property(self, cmd: dict) -> None:
        defaults = {"state": "new", "bedrooms": 2, "garden": False}
        self._add_listing(
            cmd,
            {
                f: defaults.get(f) if cmd[f] is None else cmd[f]
                for f in FIELDS["property"]
            },
        )

    def _copy_property(self, cmd: dict) -> None:
        self._add_listing(
            cmd, self._target(cmd) | {"state": "new", "selling_price": None}
        )

    def _write_property(self, cmd: dict) -> None:
        listing = self._target(cmd)
        values = self._written(cmd)
        self._check_listing(values)
        if "expected_price" in values or "selling_price" in values:
            _check_floor(listing | values)
        listing.update(values, write_date=NOW)

    def _sell_property(self, cmd: dict) -> None:
        _require(self._target(cmd)["state"] != "canceled", "canceled_cannot_sell")
        self._target(cmd).update(state="sold", write_date=NOW)

    def _cancel_property(self, cmd: dict) -> None:
        _require(self._target(cmd)["state"] != "sold", "sold_cannot_cancel")
        self._target(cmd).update(state="canceled", write_date=NOW)

    def _unlink_property(self, cmd: dict) -> None:
        for offer in self.offers_on(self.listings.pop(self._target(cmd)["id"])["id"]):
            del self.offers[offer["id"]]

    def offers_on(self, property_id: int) -> Rows:
        return [
            offer
            for offer in self.offers.values()
            if offer["property_id"] == property_id
        ]

    def _check_offer(self, values: dict) -> None:
        _require(
            all(
                values.get(f, 0) is not None
                for f in ("price", "property_id", "partner_id")
            ),
            "missing_required",
        )
        _require(
            values.get("status") in (None, "accepted", "refused", "expired"),
            "invalid_value",
        )
        for foreign_key, table in (
            ("property_id", "listings"),
            ("partner_id", "partners"),
        ):
            _require(
                foreign_key not in values or values[foreign_key] in self.rows[table],
                "unknown_reference",
            )

    def _add_offer(self, cmd: dict, values: dict) -> None:
        _require(
            self.listings.get(values["property_id"], {}).get("state") != "sold",
            "offer_on_sold",
        )
        self._check_offer(values)
        self._insert("offers", cmd, values | {"create_date": NOW, "write_date": NOW})

    def _create_offer(self, cmd: dict) -> None:
        values = {field: cmd[field] for field in FIELDS["offer"]}
        if values["partner_id"] is None:
            values["partner_id"] = min(
                row["partner_id"] for row in self.memberships[cmd["user_id"]]
            )
        if values["deadline"] is None:
            values["deadline"] = TODAY + timedelta(
                7 if values["validity"] is None else values["validity"]
            )
        self._add_offer(cmd, values | {"validity": (values["deadline"] - TODAY).days})

    def _copy_offer(self, cmd: dict) -> None:
        source = self._target(cmd)
        self._add_offer(
            cmd,
            source
            | {"status": None, "deadline": TODAY + timedelta(source["validity"] or 0)},
        )

    def _write_offer(self, cmd: dict) -> None:
        offer = self._target(cmd)
        values = self._written(cmd)
        _require(
            offer["status"] is None or "manager" in self._groups(cmd), "offer_decided"
        )
        self._check_offer(values)
        if values.get("deadline"):
            values["validity"] = (values["deadline"] - TODAY).days
        elif "validity" in values and "deadline" not in values:
            values["deadline"] = TODAY + timedelta(values["validity"] or 0)
        offer.update(values, write_date=NOW)

    def _refuse_offer(self, cmd: dict) -> None:
        self._target(cmd).update(status="refused", write_date=NOW)

    def _unlink_offer(self, cmd: dict) -> None:
        del self.offers[self._target(cmd)["id"]]

    def _check_acceptance(self, cmd: dict, claimed_listing_ids=()) -> tuple[dict, dict]:
        offer = self._target(cmd)
        listing = self.listings.get(offer["property_id"])
        _require(listing, "not_found")
        _require(
            listing["state"] != "sold" and listing["id"] not in claimed_listing_ids,
            "already_sold",
        )
        _check_floor(listing | {"selling_price": offer["price"]})
        return offer, listing

    def _accept_offer(self, cmd: dict) -> None:
        offer, listing = self._check_acceptance(cmd)
        offer.update(status="accepted", write_date=NOW)
        for competing_offer in self.offers_on(listing["id"]):
            if competing_offer["status"] is None:
                competing_offer.update(status="refused", write_date=NOW)
        price = offer["price"]
        header = {
            "partner_id": offer["partner_id"],
            "move_type": "out_invoice",
            "state": "posted",
        }
        totals = {
            "invoice_date": TODAY,
            "date": TODAY,
            "amount_total_signed": price,
            "amount_total": price,
        }
        invoice_id = self._insert("invoices", cmd, header | totals)
        line = {
            "name": f"Sale of {listing['name']}",
            "quantity": 1.0,
            "price_unit": price,
        }
        self._insert(
            "invoice_lines",
            cmd,
            line | {"move_id": invoice_id, "offer_id": offer["id"]},
        )
        listing.update(
            state="sold", selling_price=price, invoice_id=invoice_id, write_date=NOW
        )

    def _create_property_type(self, cmd: dict) -> None:
        _require(cmd["name"] is not None, "missing_required")
        self._insert("property_types", cmd, {"name": cmd["name"]})

    def _write_property_type(self, cmd: dict) -> None:
        property_type = self._target(cmd)
        values = self._written(cmd)
        _require(values.get("name", "") is not None, "missing_required")
        property_type.update(values)

    def _unlink_property_type(self, cmd: dict) -> None:
        del self.types[self._target(cmd)["id"]]
        for listing in self.listings.values():
            if listing["property_type_id"] == cmd["property_type_id"]:
                listing["property_type_id"] = None

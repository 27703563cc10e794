"""Reason codes for rejected commands and quarantined extract rows."""

UNKNOWN_ACTION = "unknown_action"
ACCESS_DENIED = "access_denied"
NOT_MANAGER = "not_manager"
NOT_FOUND = "not_found"
RULE_DENIED = "rule_denied"
MISSING_REQUIRED = "missing_required"
INVALID_VALUE = "invalid_value"
UNKNOWN_REFERENCE = "unknown_reference"
BELOW_PRICE_FLOOR = "below_price_floor"
CANCELED_CANNOT_SELL = "canceled_cannot_sell"
SOLD_CANNOT_CANCEL = "sold_cannot_cancel"
ALREADY_SOLD = "already_sold"
OFFER_ON_SOLD = "offer_on_sold"
OFFER_DECIDED = "offer_decided"
PARENT_REJECTED = "parent_rejected"

# User-facing error messages for rejected commands.
MESSAGES = {
    UNKNOWN_ACTION: "There is no such action on this kind of record.",
    ACCESS_DENIED: "None of your groups has the right to do this.",
    NOT_MANAGER: "Offers are decided by managers.",
    NOT_FOUND: "The record does not exist, or has been deleted.",
    MISSING_REQUIRED: "A required field has no value.",
    INVALID_VALUE: "The state or status is not one of the allowed codes.",
    UNKNOWN_REFERENCE: "A linked listing, type or buyer does not exist.",
    BELOW_PRICE_FLOOR: "The selling price would be more than 10% under the expected price.",
    CANCELED_CANNOT_SELL: "The listing is canceled, so it can't be marked as sold.",
    SOLD_CANNOT_CANCEL: "The listing is sold, so it can't be canceled.",
    ALREADY_SOLD: "The listing was sold before this acceptance.",
    OFFER_ON_SOLD: "The listing is sold and takes no more offers.",
    OFFER_DECIDED: "Once an offer is decided, only a manager can edit it.",
}

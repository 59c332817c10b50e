"""Record layouts of the click/checkout attribution job.

Messages arrive as envelopes ``(message_id, publish_time, value)`` whose
``value`` is meant to hold one UTF-8 JSON object.  Each event kind declares
which body fields it requires and how the others are typed; everything else
in the package derives its column lists from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

# Inactivity gap that closes a (user, product) session, in seconds.
SESSION_GAP_SECONDS = 3600

ENVELOPE_SCHEMA = "message_id STRING, publish_time TIMESTAMP, value BINARY"

# Why a message is quarantined, in the order the checks run.
REJECT_REASONS = ("invalid_utf8", "invalid_json", "not_object", "missing_field", "bad_type")


@dataclass(frozen=True)
class EventKind:
    """Body layout of one message feed.

    ``required`` fields must be present, non-null JSON strings or integers and
    become text.  ``texts`` are optional strings, ``numbers`` optional JSON
    numbers read as doubles.  ``fields`` is the wire order of all of them.
    """

    feed: str
    id_field: str
    required: tuple[str, ...]
    texts: tuple[str, ...]
    numbers: tuple[str, ...]
    fields: tuple[str, ...]

    @property
    def parsed_columns(self) -> list[str]:
        return ["message_id", "publish_time", *self.fields]

    def ddl(self) -> str:
        def typ(f: str) -> str:
            return "DOUBLE" if f in self.numbers else "STRING"

        cols = ["message_id STRING", "publish_time TIMESTAMP"] + [f"{f} {typ(f)}" for f in self.fields]
        return ", ".join(cols)


CLICK = EventKind(
    feed="click",
    id_field="click_id",
    required=("click_id", "user_id", "product_id", "datetime_occured"),
    texts=("product", "url", "user_agent", "ip_address"),
    numbers=("price",),
    fields=("click_id", "user_id", "product_id", "product", "price", "url", "user_agent",
            "ip_address", "datetime_occured"),
)

CHECKOUT = EventKind(
    feed="checkout",
    id_field="checkout_id",
    required=("checkout_id", "user_id", "product_id", "datetime_occured"),
    texts=("payment_method", "shipping_address", "billing_address", "user_agent", "ip_address"),
    numbers=("total_amount",),
    fields=("checkout_id", "user_id", "product_id", "payment_method", "total_amount",
            "shipping_address", "billing_address", "user_agent", "ip_address", "datetime_occured"),
)

KINDS = {CLICK.feed: CLICK, CHECKOUT.feed: CHECKOUT}

# Result table of the attribution job, in column order.
ATTRIBUTION_COLUMNS = ("checkout_id", "click_id", "user_id", "checkout_time", "click_time", "user_name")
ATTRIBUTION_REQUIRED = ("checkout_id", "click_id", "checkout_time", "click_time")
ATTRIBUTION_KEY = "checkout_id"
ATTRIBUTION_SCHEMA = ", ".join(f"{c} STRING" for c in ATTRIBUTION_COLUMNS)

"""Schema definitions for all feeds."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """The schema and storage details of one record type that the shop emits.

    `ts` is always event time in epoch seconds. In a stored log, `seq` is a unique sequence
    number in arrival order.

    Attributes:
        name: The feed's name.
        table: The table that holds its history.
        fields: Field names and SQL types, in CSV column order.
        unloaded: Fields that CSV loads exclude from their typed table.
        optional: String fields in which an empty CSV value is read as null.
        arrival: The table column that defines arrival order, if any.
    """

    name: str
    table: str
    fields: Mapping[str, str]
    unloaded: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    arrival: str | None = "seq"

    @property
    def schema(self) -> str:
        """The DDL schema of the stored table."""
        return _to_ddl(
            {self.arrival: "bigint", **self.fields} if self.arrival else self.fields
        )

    @property
    def loaded_fields(self) -> dict[str, str]:
        """The fields that CSV loads keep."""
        return {
            name: data_type
            for name, data_type in self.fields.items()
            if name not in self.unloaded
        }

    @property
    def loaded_schema(self) -> str:
        """The DDL schema of the typed table that CSV loads write."""
        return _to_ddl(
            {"file_name": "string", "line_no": "bigint", **self.loaded_fields}
        )


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


BEHAVIOR = Feed(
    "behavior",
    "behavior_log",
    {
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "int",
        "behavior": "string",
        "ts": "bigint",
    },
)
AD_CLICK = Feed(
    "ad_click",
    "ad_click_log",
    {
        "user_id": "string",
        "ad_id": "string",
        "province": "string",
        "city": "string",
        "ts": "bigint",
    },
    unloaded=("city",),
)
LOGIN = Feed(
    "login",
    "login_log",
    {"user_id": "string", "ip": "string", "status": "string", "ts": "bigint"},
    unloaded=("ip",),
)
ORDER = Feed(
    "order",
    "order_log",
    {"order_id": "string", "status": "string", "pay_id": "string", "ts": "bigint"},
    optional=("pay_id",),
)
RECEIPT = Feed(
    "receipt",
    "receipt_log",
    {"pay_id": "string", "pay_channel": "string", "ts": "bigint"},
)
PROMOTION = Feed(
    "promotion",
    "promotion_log",
    {"channel": "string", "ts_ms": "bigint", "behavior": "string"},
    arrival=None,
)
ACCESS = Feed("access", "access_log", {"line": "string"})

# Numbered raw lines from landed CSV files; `feed` identifies each line's schema.
LINES = Feed(
    "lines",
    "feed_lines",
    {"file_name": "string", "line_no": "bigint", "feed": "string", "line": "string"},
    arrival="line_no",
)

CSV_FEEDS = {feed.name: feed for feed in (BEHAVIOR, AD_CLICK, LOGIN, ORDER, RECEIPT)}

"""Generate a small shop dataset whose feeds cover edge cases.

All data is synthetic, including the IP addresses and the deliberately malformed lines.
One hot key holds over a third of each feed. Timestamps cluster around window boundaries, time
limits and local midnight. Records are duplicated and out of order; any field may be null or empty.
"""

import random
from datetime import datetime, timezone

from tests.support import MIDNIGHT

_BASE_TIME_OFFSETS = (
    -86400,
    -3600,
    -1800,
    -900,
    -300,
    -60,
    0,
    60,
    900,
    1800,
    3600,
    86400,
)
_BAD_NUMBERS = (
    "",
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "٧",
    "+",
    "--7",
    '"7"',
    "9223372036854775808",
)
_BAD_REQUESTS = (
    None,
    "",
    "# comment",
    "10.0.0.1 - - 03/03/2025:16:00:00 +0000 GET",
    "10.0.0.1  - - 03/03/2025:16:00:00 +0000 GET /",
    "10.0.0.1\t-\t-\t03/03/2025:16:00:00\t+0000\tGET\t/",
    "10.0.0.1 - - 03/Mar/2025:16:00:00 +0000 GET /",
    "10.0.0.1 - - 29/02/2025:16:00:00 +0000 GET /",
    "10.0.0.1 - - 3/3/2025:16:00:00 +0000 GET /",
)


def generate_edge_case_tables(seed=1):
    """Return the generated rows for every table, keyed by table name."""
    generator = _ShopDataGenerator(random.Random(seed))
    return {
        "behavior_log": generator.log(900, generator.behavior),
        "ad_click_log": generator.log(300, generator.click),
        "login_log": generator.log(700, generator.login),
        "order_log": generator.log(500, generator.order),
        "receipt_log": generator.log(250, generator.receipt),
        "access_log": [
            (row[0], generator.request(*row[1:]))
            for row in generator.log(500, generator.visit)
        ],
        "promotion_log": [generator.promotion() for _ in range(150)],
        "feed_lines": generator.lines(),
        "click_reviews": [
            ("1", True),
            ("2", False),
            ("3", False),
            ("4", True),
            ("nobody", True),
        ],
    }


class _ShopDataGenerator:
    def __init__(self, rng):
        self.chance = rng

    def pick(self, hot_value, *other_values):
        return (
            hot_value
            if self.chance.random() < 0.4
            else self.chance.choice(other_values)
        )

    def time(self):
        return (
            MIDNIGHT
            + self.chance.choice(_BASE_TIME_OFFSETS)
            + self.chance.randint(-6, 6)
        )

    def log(self, num_records, make_record):
        """Return shuffled records whose arrival order (`seq`) roughly follows event time (`ts`)."""
        records = [(*make_record(), self.time()) for _ in range(num_records)]
        records += self.chance.choices(records, k=num_records // 20) + [records[0]] * 25
        records.sort(
            key=lambda row: row[-1] + self.chance.choice((0,) * 12 + (2, 4, 70, 900))
        )
        for ts in (None, None, -5):
            records.insert(self.chance.randrange(10), (*make_record(), ts))
        rows = [(index * 7 - 100, *row) for index, row in enumerate(records)]
        self.chance.shuffle(rows)
        return rows

    def user(self):
        return self.pick("1", "2", "3", "4", "02", "-3", "访客", "", None)

    def pay_id(self):
        return self.pick("p", "P", "p ", "", None, *(f"p{i}" for i in range(12)))

    def behavior(self):
        return (
            self.pick(1, 2, 3, 4, 0, -3, 17001730, 90090009, 2**63 - 1, -(2**63), None),
            self.pick(10, *range(11, 20), -1, None),
            self.pick(1, 2, 3, None),
            self.pick(
                "pv", "pv", "pv", "cart", "cart", "fav", "buy", "buy", "PV", "", None
            ),
        )

    def click(self):
        ad_id = self.pick("7", "07", "8", "9", "10", "11", "12", "", None)
        return self.user(), ad_id, self.pick("north", "North", "澄垣", "", None), "port"

    def login(self):
        ip = self.pick("10.0.0.1", "10.0.0.2", "::1", "2", "", None)
        status = self.pick("fail", *["fail"] * 4, *["success"] * 3, "FAIL", None)
        return self.user(), ip, status

    def order(self):
        order_id = self.pick("o", "", None, *(f"o{i}" for i in range(40)))
        status = self.pick("pay", *["create"] * 6, "cancel", "PAY", None)
        return order_id, status, self.pay_id() if status == "pay" else ""

    def receipt(self):
        return self.pay_id(), self.pick("card", "wallet", "", None)

    def promotion(self):
        ts_ms = self.time() * 1000 + self.chance.choice((0, 1, 999))
        return (
            self.pick("store", "store ", None),
            self.chance.choice((ts_ms,) * 20 + (None, -1)),
            self.pick("CLICK", "INSTALL", "REGISTER", "UNINSTALL", "uninstall", None),
        )

    def visit(self):
        urls = (
            "/a",
            "/b",
            "/c",
            "",
            "/～",
            "/😀",
            "/a.css",
            "/a.css?x",
            "/x.PNG",
            "/a.js\r",
        )
        method = self.pick("GET", *["GET"] * 8, "POST", "get")
        return (
            self.pick("10.0.0.1", "10.0.0.2", "::1", ""),
            method,
            self.pick("/", *urls),
        )

    def request(self, ip, method, url, ts):
        if ts is None or self.chance.random() < 0.05:
            return self.chance.choice(_BAD_REQUESTS)
        timestamp = f"{datetime.fromtimestamp(ts, timezone.utc):%d/%m/%Y:%H:%M:%S}"
        return f"{ip} - - {timestamp} +0800 {method} {url}{self.chance.choice(('', ' HTTP/1.1 200'))}"

    def lines(self):
        record_factories = {
            "behavior": self.behavior,
            "ad_click": self.click,
            "login": self.login,
            "order": self.order,
            "receipt": self.receipt,
            "weather": self.receipt,
        }
        rows = []
        for feed, make_record in record_factories.items():
            clean = [self.line(make_record, "1") for _ in range(30)]
            dirty = [self.line(make_record, "") for _ in range(30)] + [
                "",
                "\r",
                "a;b",
                "user,ts",
            ]
            dirty += [
                f"{clean[0].rsplit(',', 1)[0]},{number}" for number in _BAD_NUMBERS
            ]
            dirty += [
                f"{clean[1]},extra,",
                f"{clean[2]}\r\r",
                "+1,007,2147483648,pv,5",
                clean[3],
            ]
            for file_name, lines in (
                ("a b+%.csv", [f"{line}\r" for line in clean]),
                ("脏.csv", dirty),
            ):
                file_rows = [
                    (line_no, f"{feed}/{file_name}", feed, line)
                    for line_no, line in enumerate(lines, 1)
                ]
                rows += file_rows + file_rows[:5]
        self.chance.shuffle(rows)
        return rows

    def line(self, make_record, null_value):
        values = (*make_record(), self.time())
        return ",".join(null_value if value is None else str(value) for value in values)

"""Business constants of the experiment analytics, kept in one place.

Every job takes an optional ``Settings``; the defaults describe the subscription
app the tables come from. Times are UTC throughout.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

DAY = 86_400
WEEK = 7 * DAY

# Billing event kinds the subscription fold reads (exact spelling).
LIFECYCLE_EVENTS = ("Subscribed", "Charged", "Canceled", "Refunded", "Upgrade", "Crossgrade", "Downgrade")

# Introductory products whose charge and refund prices are rescaled by 19.99 / 39.99.
INTRO_PRODUCTS = ("app.nx.pro.intro.1year", "app.nx.plus.intro.1year", "app.nx.pro.1year7")
INTRO_PRICE_FACTOR = 19.99 / 39.99

# Store share kept by the developer: iOS first year, iOS later and Android, other stores.
IOS_FIRST_YEAR_SHARE = 0.70
STORE_SHARE = 0.85

# Client names: the three used when an experiment lists none, and the web client.
DEFAULT_CLIENTS = ("NXT_IOS", "NXT_ANDROID", "NX_WEB")
WEB_CLIENT = "NX_WEB"
ALL_CLIENTS = ("NXT_IOS", "NXT_ANDROID", "NX_IOS", "NX_ANDROID", "NX_WEB")

# Analysis domains: name prefix '[' + domain + ']' and the chat command that runs them.
DOMAINS = ("NX Monetization", "NX Product", "NX Growth")
DOMAIN_COMMANDS = {"nxm_exps": "NX Monetization", "nxp_exps": "NX Product", "nxg_exps": "NX Growth"}

# Start events that are not usable.
INVALID_START_EVENTS = ("", "xxx")
GENERIC_START_EVENT = "App Experiment Start"
INSTALL_EVENT = "App Install"

# Entitlement digits: one decimal digit per product, from the units digit up.
RIGHTS_PRODUCTS = ("pro", "edu", "sing", "practice", "book")

# Rights classes and the digits that satisfy them ('all' accepts any digit).
RIGHTS_CLASSES = {
    "empty": (0,),
    "free": (0, 4, 5),
    "finite subscription": (1, 2),
    "lifetime": (3,),
    "any paid": (2, 3),
    "any subscription": (1, 2, 3),
    "trial": (1,),
    "expired subscription": (5,),
    "expired trial": (4,),
    "expired any": (4, 5),
    "all": None,
}

# Segment used when an experiment's configuration defines none.
DEFAULT_SEGMENT = "Total"
DEFAULT_SEGMENT_OPTIONS = {"pro_rights": "All"}

# Chat bot identity and the account allowed to ask it questions.
BOT_USER_NAME = "nx-bot"
AGENT_OWNER_ID = "U0NXOWNER01"
BOT_MENTION = "<@B0NXBOT001>"

UTC = _dt.timezone.utc


def utc(y: int, m: int, d: int, hh: int = 0, mm: int = 0, ss: int = 0) -> _dt.datetime:
    return _dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Parameters of a run. ``as_of`` stands in for the clock."""

    as_of: _dt.datetime = field(default_factory=lambda: utc(2026, 6, 1))
    control_variation: int = 1
    alpha: float = 0.05
    in_window_seconds: int = WEEK          # subscriptions within 7 days of exposure
    billing_lookback_days: int = 15        # billing log read from 15 days before the start
    refund_window_seconds: int = 14 * DAY
    cancel_month_seconds: int = 30 * DAY
    active_recent_days: int = 30           # ended experiments stay due for 30 days
    deny_list: tuple[int, ...] = tuple(range(3000, 3021))
    product: str = "NX"
    exact_distinct: bool = True
    # True restores three known quirks of the original numbers: account 0 counts as an
    # install, a person without subscriptions adds one recurring charge, and the sing,
    # practice and book rights classes read the edu digit.
    compat: bool = False

    @property
    def as_of_epoch(self) -> int:
        return int(self.as_of.timestamp())

    @property
    def as_of_date(self) -> _dt.date:
        return self.as_of.astimezone(UTC).date()

    def with_(self, **kw) -> "Settings":
        return replace(self, **kw)


DEFAULTS = Settings()

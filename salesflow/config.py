"""Settings with the defaults the pipeline ships with.

Every threshold, token list, date format and code list lives here so that callers can
override it without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text values that CSV exports use for a missing value; an exact (case-sensitive,
# untrimmed) match becomes NULL when the feed is read.
NA_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)

# Accepted invoice_date layouts: a regular expression recognising the text shape and the
# Spark datetime pattern that parses it.
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "M/d/yyyy H:mm"),
)

# Stock codes (compared upper-cased) that are fees, postage, samples or manual entries
# rather than products, and the literal prefix that marks gift vouchers.
NON_PRODUCT_CODES: tuple[str, ...] = ("AMAZONFEE", "BANK CHARGES", "C2", "DOT", "M", "POST", "S")
NON_PRODUCT_PREFIX: str = "GIFT_"

# A well-formed sales invoice number and the case-sensitive cancellation prefix.
INVOICE_PATTERN: str = r"^[0-9]{8}$"
CANCELLATION_PREFIX: str = "C"

# What a regular product code looks like: five digits and up to two letters.
PRODUCT_CODE_PATTERN: str = r"^[0-9]{5}[A-Za-z]{0,2}$"


@dataclass(frozen=True)
class QualitySettings:
    """Parameters of the data-quality rules."""

    date_min: str = "2023-01-01 00:00:00"
    date_max: str = "2024-12-31 23:59:59"
    max_quantity: int = 10000
    max_unit_price: int = 1000
    line_total_tolerance: str = "0.01"


@dataclass(frozen=True)
class FeedSettings:
    """How the raw feed is read and typed."""

    na_tokens: tuple[str, ...] = NA_TOKENS
    date_formats: tuple[tuple[str, str], ...] = DATE_FORMATS


@dataclass(frozen=True)
class Settings:
    feed: FeedSettings = field(default_factory=FeedSettings)
    quality: QualitySettings = field(default_factory=QualitySettings)
    # Lines landing more than this many hours after their invoice date count as late.
    late_after_hours: int = 48
    # Largest allowed spread of line timestamps inside one invoice, in seconds.
    max_invoice_gap_seconds: int = 3600
    top_n: int = 10


DEFAULT = Settings()

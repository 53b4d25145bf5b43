"""Column rules for bill lines and invoice positions: labels, amounts, codes, product keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinimerge.functions.text import col_


def clean_label(c) -> Column:
    """Whitespace runs to one space, ',' to ';', braces to square brackets; no trim, no case change."""
    return F.translate(F.regexp_replace(col_(c), r"\s+", " "), ",{}", ";[]")


def package_key(c) -> Column:
    """Package name reduced to letters, digits and hyphens."""
    return F.regexp_replace(col_(c), r"[^a-zA-Z0-9-]", "")


def package_slug(c) -> Column:
    """Reporting slug of a package name: lower case, ',' to ';', no braces, quotes, doubled apostrophes or spaces."""
    x = F.lower(col_(c))
    x = F.replace(x, F.lit(","), F.lit(";"))
    x = F.regexp_replace(x, r"[{}\"]", "")
    x = F.replace(x, F.lit("''"), F.lit(""))
    return F.replace(x, F.lit(" "), F.lit(""))


def strip_numeric_zeros(c) -> Column:
    """All-digit product codes lose their leading zeros ('000' becomes '0'); other codes are unchanged."""
    c = col_(c)
    stripped = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    return F.when(c.rlike(r"^[0-9]+$"), stripped).otherwise(c)


def line_amounts(list_amount, adjustment, override, billed, tax) -> dict[str, Column]:
    """Gross, discount and net of an invoice position.

    Gross is list + tax (NULL if either is NULL). For the rest a NULL amount counts as 0 and
    the first case applies: a positive override is the net; else a list at or above the billed
    amount nets the billed amount; else the adjustment is added to list and tax.
    """
    lst, adj, ovr, bil, tx = (F.coalesce(col_(x), F.lit(0.0)) for x in (list_amount, adjustment, override, billed, tax))
    gross = col_(list_amount) + col_(tax)
    discount = F.when(ovr > 0, lst - ovr).when(lst >= bil, lst - bil).otherwise(-adj)
    net = F.when(ovr > 0, ovr).when(lst >= bil, bil).otherwise(lst + adj + tx)
    return {"gross": gross, "discount": discount, "net": net}


# Channel codes of bookings and their labels (the trailing space of 'on-site camp ' is part of the label).
CHANNEL_LABELS = {
    "h": "corp. health check up",
    "a": "courier",
    "g": "general practitioner",
    "i": "international",
    "r": "corp. walk-in",
    "o": "on-site camp ",
    "p": "digital",
    "w": "walk-in",
    "v": "cc home visit",
    "m": "home visit",
}

# Bill-status codes and their labels.
BILL_STATUS_LABELS = {
    "a": "add on test",
    "r": "repeat",
    "t": "tnp",
    "c": "cancelled",
    "f": "free test",
}


def decode(c, mapping: dict[str, str]) -> Column:
    """Case-insensitive lookup in a small fixed map; unknown or NULL codes give NULL."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, F.lower(col_(c)))


def plain_amount(c) -> Column:
    """Amount text read as a double when it is a plain number, else NULL ('1,234.00' is NULL)."""
    c = col_(c)
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.cast("double"))

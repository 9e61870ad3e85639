"""Display values of the formatted report: links, labels and highlight colours.

All of them are native column expressions, so formatting runs inside the same
whole-stage-codegen projection as the rest of the report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highlight colours of the report: light green, red, blue, orange and pink.
LT_GREEN = "#a6ffb3"
LT_RED = "#ffa6b2"
LT_BLUE = "#a6fcff"
LT_ORANGE = "#ffb52b"
LT_PINK = "#ffe8ff"
WHITE = "white"


def _quoted(c: Column) -> Column:
    return F.replace(c, F.lit('"'), F.lit('""'))


def fill_template(template: str, placeholder: str, value: Column) -> Column:
    """Substitute ``value`` for ``placeholder`` in a URL template."""
    parts = template.split(placeholder)
    pieces: list[Column] = [F.lit(parts[0])]
    for rest in parts[1:]:
        pieces += [value, F.lit(rest)]
    return F.concat(*pieces)


def hyperlink(url: Column, label: Column, for_excel: bool = True) -> Column:
    """``=HYPERLINK("url", "label")`` with embedded quotes doubled; NULL if either is NULL.

    Without ``for_excel`` the bare label is returned.
    """
    if not for_excel:
        return label
    return F.concat(F.lit('=HYPERLINK("'), _quoted(url), F.lit('", "'), _quoted(label), F.lit('")'))


def last_token(s: Column, sep: str = ",") -> Column:
    """Text after the last separator (the whole text when there is none)."""
    return F.substring_index(s, sep, -1)


def enum_label(slug: Column, names: dict[str, str] | None = None) -> Column:
    """Order-flow slug to a display label: 'paper_form' -> 'Paper Form'.

    NULL or '' gives NULL.  ``names`` optionally maps a slug to its enum name
    first; unmapped slugs are labelled from the slug itself.
    """
    name = slug
    if names:
        mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
        name = F.coalesce(F.try_element_at(mapping, slug), slug)
    return F.when(F.coalesce(slug, F.lit("")) != "", F.initcap(F.replace(name, F.lit("_"), F.lit(" "))))


def converted_label(flag: Column) -> Column:
    return F.when(flag, "converted").otherwise("not converted")


def _round_half_up(num: Column, den: int) -> Column:
    """Round num/den half up for non-negative integer ``num``."""
    return F.floor((num * 2 + den) / F.lit(2 * den)).cast("int")


def _hex2(v: Column) -> Column:
    return F.lpad(F.lower(F.hex(v)), 2, "0")


def identity_color(first_initial: Column, last_initial: Column) -> Column:
    """Stable pastel '#rrggbb' for a pair of initials.

    h = first 8 hex digits of md5(lower(initials)) as an unsigned number; hue
    h mod 360 degrees, saturation 0.5, lightness (70 + (h div 360) mod 30)/100,
    converted from HSL to RGB with exact integer arithmetic and every channel
    rounded half up.  With lightness L% >= 50 and saturation 1/2, the channel
    values times 200 are: max = L + 100, min = 3L - 100, and the middle one
    interpolates between them by the hue's distance to its sector edge.
    """
    h = F.conv(F.substring(F.md5(F.lower(F.concat(first_initial, last_initial))), 1, 8), 16, 10).cast("bigint")
    hue = (h % 360).cast("int")
    light = (F.lit(70) + F.floor(h / 360) % 30).cast("int")
    hi = _round_half_up(255 * (light + 100), 200)
    lo = _round_half_up(255 * (3 * light - 100), 200)
    d = F.abs(hue % 120 - 60)
    # middle channel = m + X with X = C * (60 - d) / 60, C = (100 - L)/100, m = (3L - 100)/200
    mid = _round_half_up(255 * ((100 - light) * (60 - d) + 30 * (3 * light - 100)), 6000)
    sector = F.floor(hue / 60).cast("int")
    r = F.when(sector.isin(0, 5), hi).when(sector.isin(1, 4), mid).otherwise(lo)
    g = F.when(sector.isin(1, 2), hi).when(sector.isin(0, 3), mid).otherwise(lo)
    b = F.when(sector.isin(3, 4), hi).when(sector.isin(2, 5), mid).otherwise(lo)
    return F.concat(F.lit("#"), _hex2(r), _hex2(g), _hex2(b))


def order_flow_color(label: Column) -> Column:
    return F.when(label == "Emr", LT_BLUE).otherwise(WHITE)


def transfer_count_color(n: Column) -> Column:
    return F.when(n > 0, LT_RED).otherwise(LT_GREEN)


def converted_color(flag: Column) -> Column:
    return F.when(flag, LT_ORANGE).otherwise(LT_PINK)


def sample_count_color(n: Column) -> Column:
    return F.when(n == 1, LT_GREEN).otherwise(LT_RED)

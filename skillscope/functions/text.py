"""Column expressions over text: keys, clean-up and the offer-table rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a trim removes: Java's \s plus the no-break space that pages use
# between thousands.
_WS = r"[\s\x{00A0}]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim white space at both ends, the no-break space included."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def tag_key(c: Column | str) -> Column:
    """Lookup key of a raw tag: trimmed, ';' written as '//', case folded.

    Applied to both the offers' tags and the dictionary's, so the two sides
    meet on one form. Accents and look-alike letters stay distinct.
    """
    return F.lower(F.replace(trim_ws(c), F.lit(";"), F.lit("//")))


def strip_tags(c: Column | str) -> Column:
    """Delete anything that looks like a tag; does not cross newlines."""
    return F.regexp_replace(col_of(c), r"<[^>\n]*>", "")


def spell_symbols(c: Column | str) -> Column:
    """Spell out '#', '+' and '.' the way the collector stores tags."""
    out = F.replace(col_of(c), F.lit("#"), F.lit("sharp"))
    out = F.replace(out, F.lit("+"), F.lit("plus"))
    return F.replace(out, F.lit("."), F.lit("dot"))


def clean_tokens(arr: Column | str) -> Column:
    """Remove square brackets, trim each item and drop empty items."""
    cleaned = F.transform(col_of(arr), lambda x: trim_ws(F.regexp_replace(x, r"[\[\]]", "")))
    return F.filter(cleaned, lambda x: x != "")


def strip_prefix_chars(c: Column | str, n_chars: Column | int) -> Column:
    """Drop the first n characters, then leading spaces (characters, not bytes)."""
    start = (n_chars if isinstance(n_chars, Column) else F.lit(n_chars)) + 1
    return F.ltrim(col_of(c).substr(start, F.lit(1 << 30)))


# Ordered seniority levels: the trimmed, lower-cased raw value and its label.
# A two-level value joins the lower and the upper level with '//'.
SENIORITY_LEVELS: tuple[tuple[str, str], ...] = (
    ("trainee", "1. Trainee"),
    ("trainee//junior", "2. Trainee-Junior"),
    ("junior", "3. Junior"),
    ("junior//mid", "4. Junior-Mid"),
    ("mid", "5. Mid"),
    ("mid//senior", "6. Mid-Senior"),
    ("senior", "7. Senior"),
    ("senior//expert", "8. Senior-Expert"),
    ("expert", "9. Expert"),
)


def seniority_label(raw: Column | str) -> Column:
    """Ordered label of a raw seniority value, NULL when unknown.

    One map lookup keeps the expression small: a single literal map from the
    lower-cased value to its label.
    """
    levels = F.create_map(*[F.lit(x) for pair in SENIORITY_LEVELS for x in pair])
    return F.try_element_at(levels, F.lower(F.trim(col_of(raw))))


def seniority_level(label: Column | str) -> Column:
    """Level 1 to 9 from a label's leading number; NULL for a NULL label."""
    return F.regexp_extract(col_of(label), r"^(\d+)\.", 1).try_cast("int")


def employment_type(details: Column | str) -> Column:
    """Contract type from the salary details; the first match wins."""
    d = F.lower(col_of(details))
    return (
        F.when(d.contains("uop"), "Employment Contract")
        .when(d.contains("na rękę") | d.contains("b2b"), "B2B")
        .otherwise("OTHER")
    )


def category_name(raw: Column | str) -> Column:
    """Offer category: the stored text less its 10-character 'Kategoria:' prefix."""
    return strip_prefix_chars(raw, 10)


def link_path(c: Column | str) -> Column:
    """A link less its scheme and host; a relative link is already a path."""
    c = col_of(c)
    return F.when(c.contains("://"), F.regexp_replace(c, r"^[^/]*://[^/]*", "")).otherwise(c)


def id_from_link(c: Column | str) -> Column:
    """Offer id: the text after the last '-', less its final character."""
    tail = F.substring_index(col_of(c), "-", -1)
    return tail.substr(F.lit(1), F.length(tail) - 1)

"""Sitemap markup: index children through Spark's XML parser, URL-set entries by pattern.

Index bodies go through ``from_xml``, so a body that is not well-formed XML yields nothing.
URL sets are read entry by entry: every ``url`` element closed before the body ends gives its
``loc`` text, so a truncated file still yields its complete entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescope.functions.text import col_of, strip_ws

# Prefix of a namespaced tag, such as 'image:' in '<image:loc>'.
_PREFIX = "(?:[A-Za-z_][A-Za-z0-9_.-]*:)?"
_URL_ELEMENT = f"(?s)<({_PREFIX})url(?:\\s[^>]*)?>(.*?)</{_PREFIX}url\\s*>"
# What a single pass over character data meets: a CDATA section, a reference, plain text, a stray '&' or '<'.
_TOKEN = "(?s)<!\\[CDATA\\[.*?\\]\\]>|&[A-Za-z]+;|&#[0-9A-Za-z]+;|[^&<]+|[&<]"

# The five predefined XML entities.
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}

# An element other than 'loc', from its opening to its closing tag.
_OTHER_ELEMENT = f"(?s)<(?!{_PREFIX}loc[\\s>/])([A-Za-z_][A-Za-z0-9_.:-]*)(?:\\s[^>]*)?(?<!/)>.*?</\\1\\s*>"
_LOC_COMES_FIRST = f"^<[^>]*>\\s*<{_PREFIX}loc[\\s>]"


def _referenced_character(token: Column) -> Column:
    """The character that a numeric reference names; NULL if XML allows no such character."""
    decimal = F.regexp_extract(token, "^&#0*([0-9]{1,7});$", 1)
    hexadecimal = F.regexp_extract(token, "^&#[xX]0*([0-9A-Fa-f]{1,6});$", 1)
    code = F.when(decimal != "", decimal).when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).cast("int")
    allowed = code.isin(9, 10, 13) | code.between(0x20, 0xD7FF) | code.between(0xE000, 0xFFFD) | code.between(0x10000, 0x10FFFF)
    safe = F.when(allowed, code).otherwise(F.lit(0x20))
    return F.when(allowed, F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32"))


def decode_xml_text(text: Column | str) -> Column:
    """Character data of an element, with references decoded and CDATA sections unwrapped.

    The text is read once from left to right, so '&#38;lt;' gives '&lt;'.  A reference to an unknown
    entity or an impossible character stays as written.
    """
    t = col_of(text)
    named = F.create_map(*[F.lit(x) for pair in NAMED_ENTITIES.items() for x in pair])

    def decoded(token: Column) -> Column:
        return (
            F.when(token.startswith("<![CDATA["), F.substring(token, F.lit(10), F.length(token) - 12))
            .when(token.startswith("&#"), F.coalesce(_referenced_character(token), token))
            .when(token.startswith("&"), F.coalesce(F.try_element_at(named, token), token))
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(t, F.lit(_TOKEN), F.lit(0))
    return F.when(t.contains("&") | t.contains("<"), F.array_join(F.transform(tokens, decoded), "")).otherwise(t)


def url_set_locations(body: Column | str) -> Column:
    """Array of the stripped, decoded loc texts of every complete url entry of a URL set.

    The loc must be a child of the url element and bear its prefix, so neither '<image:loc>' nor the loc
    of a '<video>' block is taken.  Entries without a loc, or with an empty one, give nothing.
    """
    visible = F.regexp_replace(col_of(body), "(?s)<!--.*?-->", "")
    elements = F.regexp_extract_all(visible, F.lit(_URL_ELEMENT), F.lit(0))

    def loc_of(element: Column) -> Column:
        prefix = F.regexp_extract(element, f"^<({_PREFIX})url", 1)
        inner = F.regexp_replace(F.regexp_replace(element, "^<[^>]*>", ""), _OTHER_ELEMENT, "")
        children = F.when(element.rlike(_LOC_COMES_FIRST), element).otherwise(inner)
        pattern = F.concat(F.lit("(?s)<"), prefix, F.lit("loc(?:\\s[^>]*)?>(.*?)</"), prefix, F.lit("loc\\s*>"))
        unprefixed = F.regexp_extract(children, "(?s)<loc(?:\\s[^>]*)?>(.*?)</loc\\s*>", 1)
        raw = F.when(prefix == F.lit(""), unprefixed).otherwise(F.call_function("regexp_extract", children, pattern, F.lit(1)))
        return strip_ws(decode_xml_text(raw))

    locs = F.transform(elements, loc_of)
    return F.filter(locs, lambda s: s != F.lit(""))


INDEX_SCHEMA = "sitemap array<struct<loc: string>>, _corrupt_record string"
# An index ends with its root's closing tag; only comments may follow.
_INDEX_END = f"(?s)</{_PREFIX}sitemapindex\\s*>\\s*(?:<!--.*?-->\\s*)*\\z"


def index_child_locations(body: Column | str) -> Column:
    """Array of the stripped loc texts of the sitemap children of a well-formed index body."""
    text = strip_ws(body)
    parsed = F.from_xml(text, F.lit(INDEX_SCHEMA), {"ignoreNamespace": "true", "columnNameOfCorruptRecord": "_corrupt_record"})
    sound = parsed.getField("_corrupt_record").isNull() & text.rlike(_INDEX_END)
    locs = F.transform(F.when(sound, parsed.getField("sitemap")), lambda s: strip_ws(s.getField("loc")))
    return F.filter(locs, lambda s: s.isNotNull() & (s != F.lit("")))

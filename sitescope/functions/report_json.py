"""Fields of a JSON audit report, read from one variant parse of the body.

The body is parsed once with ``try_parse_json``; each field is then a cheap path lookup on the
binary variant.  Absent fields, JSON nulls and wrongly typed values are told apart exactly:
an absent text field is '', an absent display text is '', an absent timing total is 0 and an
explicit null total is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescope.functions.text import WHITE_SPACE_CLASS, decimal_or_null

# Result column, then the report's top-level text field it comes from.
TEXT_FIELDS = (
    ("url", "finalDisplayedUrl"),
    ("requested_url", "requestedUrl"),
    ("lighthouse_version", "lighthouseVersion"),
    ("fetch_time", "fetchTime"),
)

# Result column, then the category id whose score it holds.
CATEGORY_FIELDS = (
    ("performance_score", "performance"),
    ("accessibility_score", "accessibility"),
    ("best_practices_score", "best-practices"),
    ("seo_score", "seo"),
)

# Display-text column, parsed measure column, then the audit id whose displayValue it holds.
AUDIT_FIELDS = (
    ("fcp_text", "first_contentful_paint", "first-contentful-paint"),
    ("lcp_text", "largest_contentful_paint", "largest-contentful-paint"),
    ("interactive_text", "interactive", "interactive"),
    ("speed_index_text", "speed_index", "speed-index"),
    ("tbt_text", "total_blocking_time", "total-blocking-time"),
    ("cls_text", "cumulative_layout_shift", "cumulative-layout-shift"),
)

MEASURES = (
    "performance_score", "accessibility_score", "best_practices_score", "seo_score",
    "first_contentful_paint", "largest_contentful_paint", "interactive", "speed_index",
    "total_blocking_time", "cumulative_layout_shift", "timing_total",
)


#: Bytes from which a valid body can exceed what one variant, or a string in it, can hold.
VARIANT_BYTES = 1 << 24

#: The fields read from such a body.  Each value stays as it is written, so an absent one differs from a null.
_FIXED_FIELDS = (
    "report struct<requestedUrl: variant, finalDisplayedUrl: variant, lighthouseVersion: variant, fetchTime: variant,"
    " categories: map<string, struct<score: variant>>, audits: map<string, struct<score: variant, displayValue: variant>>,"
    " timing: struct<total: variant>>, end int, _corrupt_record string"
)


def _parse_fixed_fields(body: Column) -> Column:
    """Variant of the fixed report fields of one JSON object of any size, else NULL.

    Reading them in a wrapper shows that nothing follows the object.
    """
    wrapped = F.concat(F.lit('{"report":'), body, F.lit(',"end":0}'))
    read = F.from_json(wrapped, _FIXED_FIELDS)
    alone = F.size(F.json_object_keys(wrapped)) == 2
    return F.when(read["_corrupt_record"].isNull() & alone, F.try_parse_json(F.to_json(read["report"])))


def parse_body(body: Column) -> Column:
    """Variant of a body that is one valid JSON value, else NULL.

    The parser ignores text after a value, so the body is read as the first of two elements.  Of a
    body too large for a variant only the fixed report fields are read.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    alone = F.try_variant_get(pair, F.lit("$[1]"), "variant").isNotNull() & F.try_variant_get(pair, F.lit("$[2]"), "variant").isNull()
    whole = F.when(alone, F.try_variant_get(pair, F.lit("$[0]"), "variant"))
    return F.coalesce(whole, F.when(F.octet_length(body) >= VARIANT_BYTES, _parse_fixed_fields(body)))


def reject_reason(body: Column, parsed: Column) -> Column:
    """'empty', 'malformed' or 'not_object' for bodies that are not a JSON object, else NULL.

    Both tests are anchored at the start of the body, so a large body costs almost nothing.
    """
    blank = body.rlike(f"^{WHITE_SPACE_CLASS}*\\z")
    return (
        F.when(parsed.isNull(), F.when(blank, F.lit("empty")).otherwise(F.lit("malformed")))
        .when(~body.rlike("^[ \\t\\n\\r]*\\{"), F.lit("not_object"))
    )


def _node(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, F.lit(path), "variant")


def _as_text(node: Column) -> Column:
    return F.try_variant_get(node, F.lit("$"), "string")


def text_field(parsed: Column, path: str, absent: str | None = "") -> Column:
    """String at ``path``: ``absent`` when missing, NULL for JSON null, numbers as their text."""
    node = _node(parsed, path)
    return F.when(node.isNull(), F.lit(absent)).when(F.is_variant_null(node), F.lit(None).cast("string")).otherwise(_as_text(node))


def number_field(parsed: Column, path: str) -> Column:
    """A JSON number, or a string holding a decimal number, as double; anything else NULL."""
    return decimal_or_null(F.try_variant_get(parsed, F.lit(path), "string"))


def score_path(category: str) -> str:
    return f"$.categories['{category}'].score"


def display_path(audit: str) -> str:
    return f"$.audits['{audit}'].displayValue"


def timing_total(parsed: Column) -> Column:
    """timing.total: 0 when timing or total is absent, NULL when total is null or not numeric."""
    node = _node(parsed, "$.timing.total")
    return (
        F.when(node.isNull(), F.lit(0.0))
        .when(F.is_variant_null(node), F.lit(None).cast("double"))
        .otherwise(decimal_or_null(_as_text(node)))
    )


def report_field_columns(parsed: Column) -> list[Column]:
    """The fixed report fields, named as result columns (display values still as text)."""
    cols = [text_field(parsed, f"$.{key}").alias(name) for name, key in TEXT_FIELDS]
    cols += [number_field(parsed, score_path(cat)).alias(name) for name, cat in CATEGORY_FIELDS]
    cols += [text_field(parsed, display_path(audit)).alias(text) for text, _, audit in AUDIT_FIELDS]
    cols.append(timing_total(parsed).alias("timing_total"))
    return cols

"""URL column functions: authority, report file keys, reference resolution, asset test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescope.functions.text import col_of

UNKNOWN_DOMAIN = "unknown-domain"

# File endings that mark a discovered URL as an asset rather than an HTML page.
ASSET_EXTENSIONS = (
    ".jpg", ".jpeg", ".png", ".gif", ".bmp", ".svg", ".webp",
    ".pdf", ".doc", ".docx", ".xls", ".xlsx", ".ppt", ".pptx",
    ".zip", ".rar", ".exe", ".dmg", ".mp3", ".mp4", ".avi", ".mov",
    ".flv", ".wmv", ".mkv", ".ogg", ".ogv", ".webm", ".mpg", ".mpeg",
)

# RFC 3986 appendix B: scheme, authority, path, query, fragment.
_URI = "^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\\?([^#]*))?(#(.*))?"
_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:"
_AUTHORITY = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"


def url_authority(url: Column | str) -> Column:
    """The authority after a leading '//' (optionally after a scheme), or '' when absent."""
    return F.regexp_extract(col_of(url), _AUTHORITY, 1)


def url_domain(url: Column | str) -> Column:
    """The URL's authority exactly as written (case, user info, port), else 'unknown-domain'."""
    auth = url_authority(url)
    return F.when(auth != F.lit(""), auth).otherwise(F.lit(UNKNOWN_DOMAIN))


def url_section(url: Column | str) -> Column:
    """The first part of a URL's path, as written; '' for a URL without a path or an authority."""
    return F.regexp_extract(col_of(url), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]+/([^/?#]*)", 1)


def report_key(url: Column | str, mode: Column | str) -> Column:
    """File name the auditor gives a report: scheme prefixes deleted, '/?&:' mapped to '_'."""
    u = F.replace(F.replace(col_of(url), F.lit("https://"), F.lit("")), F.lit("http://"), F.lit(""))
    return F.concat(F.translate(u, "/?&:", "____"), F.lit("_"), col_of(mode), F.lit(".json"))


def is_asset_url(url: Column | str) -> Column:
    """True when the lower-cased URL text ends with a listed asset extension."""
    alternation = "|".join(e.lstrip(".") for e in ASSET_EXTENSIONS)
    return F.lower(col_of(url)).rlike(f"\\.({alternation})\\z")


def site_base(base_url: Column | str) -> Column:
    """Base URL of a site scan: the stripped text, with 'http://' unless it starts with 'http'."""
    from sitescope.functions.text import strip_ws

    b = strip_ws(base_url)
    return F.when(b.startswith("http"), b).otherwise(F.concat(F.lit("http://"), b))


def origin(url: Column | str) -> Column:
    """Scheme and authority part of a URL ('http://host:port'), as written."""
    return F.regexp_extract(col_of(url), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?", 0)


def site_host(base_url: Column | str) -> Column:
    """Site identity of a scan: base stripped of white space, scheme and trailing '/', lower-cased."""
    from sitescope.functions.text import strip_ws

    b = strip_ws(base_url)
    b = F.regexp_replace(b, "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    return F.lower(F.regexp_replace(b, "/+\\z", ""))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 with higher-order array functions; a path without a root stays as it is."""
    segs = F.split(path, "/", -1)
    body = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    stack = F.aggregate(
        body,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == F.lit("."), acc)
        .when(s == F.lit(".."), F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    joined = F.concat(F.lit("/"), F.array_join(stack, "/"))
    last = F.element_at(segs, -1)
    trailing = (last == F.lit(".")) | (last == F.lit(".."))
    return F.when(~path.startswith("/"), path).when(
        trailing & ~joined.endswith("/"), F.concat(joined, F.lit("/"))
    ).otherwise(joined)


URI_PARTS = ("scheme", "has_auth", "auth", "path", "has_query", "query", "has_frag", "frag")


def uri_parts(url: Column | str) -> dict[str, Column]:
    """RFC 3986 components of a URI reference, each one regular-expression extraction."""
    u = col_of(url)
    return {
        "scheme": F.regexp_extract(u, _URI, 2),
        "has_auth": F.regexp_extract(u, _URI, 3) != F.lit(""),
        "auth": F.regexp_extract(u, _URI, 4),
        "path": F.regexp_extract(u, _URI, 5),
        "has_query": F.regexp_extract(u, _URI, 6) != F.lit(""),
        "query": F.regexp_extract(u, _URI, 7),
        "has_frag": F.regexp_extract(u, _URI, 8) != F.lit(""),
        "frag": F.regexp_extract(u, _URI, 9),
        "absolute": u.rlike(_SCHEME),
    }


def resolve_from_parts(b: dict[str, Column], r: dict[str, Column]) -> Column:
    """RFC 3986 section 5.2.2 on parsed components; dot segments are removed once."""
    own_root = r["absolute"] | r["has_auth"]
    keep_base_path = ~own_root & (r["path"] == F.lit(""))
    base_dir = F.when(b["has_auth"] & (b["path"] == F.lit("")), F.lit("/")).otherwise(F.regexp_extract(b["path"], "^(.*/)?", 0))
    chosen = F.when(own_root | r["path"].startswith("/"), r["path"]).otherwise(F.concat(base_dir, r["path"]))
    path = F.when(keep_base_path, b["path"]).otherwise(remove_dot_segments(chosen))
    scheme = F.when(r["absolute"], r["scheme"]).otherwise(b["scheme"])
    has_auth = F.when(own_root, r["has_auth"]).otherwise(b["has_auth"])
    auth = F.when(own_root, r["auth"]).otherwise(b["auth"])
    use_ref_query = ~keep_base_path | r["has_query"]
    has_query = F.when(use_ref_query, r["has_query"]).otherwise(b["has_query"])
    query = F.when(use_ref_query, r["query"]).otherwise(b["query"])
    return F.concat(
        F.when(scheme != F.lit(""), F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(has_auth, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(has_query, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(r["has_frag"], F.concat(F.lit("#"), r["frag"])).otherwise(F.lit("")),
    )


def resolve_reference(base: Column | str, ref: Column | str) -> Column:
    """Resolve ``ref`` against ``base`` as an RFC 3986 relative reference (section 5.2.2)."""
    return resolve_from_parts(uri_parts(base), uri_parts(ref))


def with_resolved(df, base: str, ref: str, out: str):
    """Add column ``out``: ``ref`` resolved against ``base``.

    The components are extracted in their own projection, so each regular expression runs
    once per row and the generated code stays small.
    """
    names = {}
    cols = []
    for side, c in (("b", base), ("r", ref)):
        parts = uri_parts(c)
        names[side] = {k: f"_{side}_{k}" for k in parts}
        cols += [v.alias(names[side][k]) for k, v in parts.items()]
    staged = df.select("*", *cols)
    b = {k: F.col(v) for k, v in names["b"].items()}
    r = {k: F.col(v) for k, v in names["r"].items()}
    return staged.withColumn(out, resolve_from_parts(b, r)).drop(*names["b"].values(), *names["r"].values())


def normal_form(url: Column | str) -> Column:
    """Likely-same-page form: scheme lower-cased with http counted as https, host lower-cased (user
    information is not), fragment removed, trailing '/' of the path removed; query and path case kept."""
    u = col_of(url)
    scheme = F.lower(F.regexp_extract(u, _URI, 2))
    scheme = F.when(scheme == F.lit("http"), F.lit("https")).otherwise(scheme)
    auth_def = F.regexp_extract(u, _URI, 3) != F.lit("")
    written = F.regexp_extract(u, _URI, 4)
    auth = F.concat(F.regexp_extract(written, "^(.*@)?", 0), F.lower(F.regexp_extract(written, "[^@]*\\z", 0)))
    path = F.regexp_replace(F.regexp_extract(u, _URI, 5), "/+\\z", "")
    query_def = F.regexp_extract(u, _URI, 6) != F.lit("")
    query = F.regexp_extract(u, _URI, 7)
    return F.concat(
        F.when(scheme != F.lit(""), F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(auth_def, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(query_def, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
    )

"""URL helpers: reference resolution against a page URL and the host of a link.

Resolution follows RFC 3986 section 5.2 and runs JVM-side: the reference and the base are
split with regular expressions and '.' / '..' segments are removed with an ``aggregate`` over
the path segments, so links of every page resolve inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# scheme://authority of an absolute URL.
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def _path(ref: Column) -> Column:
    return F.regexp_extract(ref, r"^([^?#]*)", 1)


def _query(ref: Column) -> Column:
    """'?query' including the mark, or '' when the reference has none."""
    return F.regexp_extract(ref, r"^[^?#]*(\?[^#]*)", 1)


def _fragment(ref: Column) -> Column:
    return F.regexp_extract(ref, r"^[^#]*(#.*)$", 1)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4 for an absolute path: drop '.' segments, let '..' remove its parent."""
    segs = F.split(path, "/")
    body = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    stack = F.aggregate(
        body,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == F.lit("."), acc)
        .when(s == F.lit(".."), F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    trailing = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    cleaned = F.when(F.size(stack) == 0, F.lit("/")).otherwise(
        F.concat(F.lit("/"), F.array_join(stack, "/"), trailing)
    )
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), cleaned).otherwise(path)


def resolve_url(base: Column, href: Column) -> Column:
    """RFC 3986 resolution of ``href`` (white space trimmed) against the page URL ``base``.

    Absolute hrefs stay as written; '//host/p' takes the base scheme; '/p' the base scheme and
    host; '?q' replaces the base query; '#f' keeps base path and query; other relative paths
    resolve against the base directory. An empty href gives the base (without fragment).
    Host case is kept.
    """
    h = F.regexp_replace(href, r"^\s+|\s+$", "")
    origin = F.regexp_extract(base, _ORIGIN, 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*:)", 1)
    b_rest = F.substring(base, F.length(origin) + 1, 1 << 30)  # path?query#fragment of base
    b_path = _path(b_rest)
    b_query = _query(b_rest)
    r_path = _path(h)
    r_query = _query(h)
    r_frag = _fragment(h)
    b_dir = F.when(b_path == F.lit(""), F.lit("/")).otherwise(
        F.regexp_extract(b_path, r"^(.*/)", 1)
    )
    merged = F.concat(b_dir, r_path)
    return (
        F.when(base.isNull() | href.isNull(), F.lit(None).cast("string"))
        .when(h.rlike(_SCHEME), h)
        .when(
            h.startswith("//"),
            F.concat(
                scheme,
                F.regexp_extract(h, r"^(//[^/?#]*)", 1),
                remove_dot_segments(F.regexp_extract(h, r"^//[^/?#]*([^?#]*)", 1)),
                r_query,
                r_frag,
            ),
        )
        .when(origin == F.lit(""), F.lit(None).cast("string"))
        .when(
            r_path == F.lit(""),
            F.concat(
                origin,
                b_path,
                F.when(h.startswith("?"), r_query).otherwise(b_query),
                r_frag,
            ),
        )
        .when(r_path.startswith("/"), F.concat(origin, remove_dot_segments(r_path), r_query, r_frag))
        .otherwise(F.concat(origin, remove_dot_segments(merged), r_query, r_frag))
    )


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, without user info or port; NULL without one."""
    authority = F.regexp_extract(url, _AUTHORITY, 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    host = F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))
    return F.when(host != F.lit(""), host)


def host_allowed(host: Column, domain: Column) -> Column:
    """Host equals the allowed domain or is a subdomain of it (both lower-cased)."""
    d = F.lower(domain)
    return (host == d) | host.endswith(F.concat(F.lit("."), d))

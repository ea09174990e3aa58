"""Resolve relative URLs according to RFC 3986 section 5."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, authority, path, query and fragment with their delimiters, so an empty string means absent.
_URL_PARTS_PATTERN = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)
# Fast path for the common case: a root-relative link in which no segment is empty or starts with a dot.
_NORMALISED_PATH_PATTERN = r"\A(?:/[^/.][^/]*+)++\z"


def _parts(url: Column | str, num_parts: int) -> list[Column]:
    return [
        F.regexp_extract(url, _URL_PARTS_PATTERN, group + 1)
        for group in range(num_parts)
    ]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/?[^/]*\z", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment.isin("/.", ".", ".."), acc)
            .otherwise(F.concat(acc, segment))
        )

    # A trailing '.' or '..' refers to a directory, so append a slash. The split keeps each segment's leading slash.
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "(?=/)")
    return F.aggregate(segments, F.lit(""), apply_segment)


def resolve_url(base_url: Column | str, link: Column | str) -> Column:
    """Resolve `link` against `base_url` without percent-encoding or decoding. Return null if `link` is null."""
    base_scheme, base_authority, base_path, base_query = _parts(base_url, 4)
    scheme, authority, path, query, fragment = _parts(link, 5)
    has_scheme = scheme != ""
    has_authority = authority != ""
    has_path = path != ""
    has_origin = has_scheme | has_authority

    origin = F.concat(
        F.when(has_scheme, scheme).otherwise(base_scheme),
        F.when(has_origin, authority).otherwise(base_authority),
    )
    base_dir = F.when((base_authority != "") & (base_path == ""), "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    full_path = F.when(has_origin | path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    base_target = F.concat(base_path, F.when(query != "", query).otherwise(base_query))
    target = F.when(
        has_origin | has_path, F.concat(_remove_dot_segments(full_path), query)
    ).otherwise(base_target)
    same_origin_url = F.concat(base_scheme, base_authority, link)
    return F.when(
        F.rlike(link, F.lit(_NORMALISED_PATH_PATTERN)), same_origin_url
    ).otherwise(F.concat(origin, target, fragment))

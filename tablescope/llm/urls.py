"""Column expressions for parsing and normalizing URLs. None of them raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = rf"{_SCHEME}//[^/?#]*"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased.

    The result is empty if the URL is null or has no `://`.
    """
    return ascii_lower(
        F.coalesce(F.regexp_extract(column(url), _HOST_AND_PATH, 1), F.lit(""))
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text after the host up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return F.coalesce(F.regexp_extract(column(url), _HOST_AND_PATH, 2), F.lit(""))


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL to its canonical form, returning null for null or blank input.

    Scheme and host are lower-cased. Default ports, dot segments, tracking parameters and the fragment are removed, and
    the remaining parameters are sorted. Text that is not an absolute URL is only trimmed.
    """
    url = F.trim(column(url))
    origin = ascii_lower(F.regexp_extract(url, _ORIGIN, 0))
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    parameters = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(
                parameters, lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM)
            )
        ),
        "&",
    )
    absolute = F.concat_ws(
        "?",
        F.concat(origin, _remove_dot_segments(url_path(url))),
        F.nullif(query, F.lit("")),
    )
    return F.when(url.rlike(_ORIGIN), absolute).when(url != "", url)


def resolve_url(base: ColumnOrName, reference: ColumnOrName) -> Column:
    """Resolve `reference` against the `base` URL, returning null if `reference` is null."""
    base, reference = column(base), F.trim(column(reference))
    origin = F.regexp_extract(base, _ORIGIN, 0)
    base_dir = F.regexp_extract(
        F.concat(F.lit("/"), F.substring(url_path(base), 2, F.length(base))),
        "(?s)^.*/",
        0,
    )
    path, suffix = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    absolute_path = _remove_dot_segments(
        F.concat(F.when(path.startswith("/"), "").otherwise(base_dir), path)
    )
    return (
        F.when(reference.rlike(_SCHEME), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.regexp_extract(base, _SCHEME, 0), reference),
        )
        .when(reference.startswith("?"), F.concat(origin, url_path(base), reference))
        .when(path == "", F.concat(F.substring_index(base, "#", 1), reference))
        .otherwise(F.concat(origin, absolute_path, suffix))
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, _UPPER, _LOWER)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments, returning a path with a leading slash.

    A named segment enters a directory level and `..` leaves one. A named segment is kept if it is the last step at its
    level, so a single sort avoids copying the path once per segment.
    """

    def make_step(level: Column, segment: Column) -> Column:
        return F.struct(level.alias("level"), segment.alias("by"))

    def sort_by_level(segments: Column) -> Column:
        names = F.filter(segments, lambda segment: segment.text != "..")
        parent_refs = F.filter(segments, lambda segment: segment.text == "..")
        name_steps = F.transform(
            names, lambda name, i: make_step(2 * i - name.place + 1, name)
        )
        return F.sort_array(
            F.concat(
                name_steps,
                F.transform(
                    parent_refs, lambda ref, i: make_step(ref.place - 2 * i, ref)
                ),
            )
        )

    def keep_last_per_level(steps: Column) -> Column:
        last_steps = F.filter(
            steps, lambda step, i: ~step.level.eqNullSafe(F.get(steps, i + 1).level)
        )
        return F.array_remove(last_steps["by"]["text"], "..")

    parts = F.array_remove(
        F.split(F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"),
        ".",
    )
    segments = F.transform(
        parts, lambda part, i: F.struct(i.alias("place"), part.alias("text"))
    )
    # Wrap the value in a one-element array so it is evaluated once, however often the function references it.
    resolved_segments = F.transform(
        F.transform(F.array(segments), sort_by_level), keep_last_per_level
    )[0]
    resolved_path = F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))
    return (
        F.when(path == "", "/").when(path.contains("/."), resolved_path).otherwise(path)
    )

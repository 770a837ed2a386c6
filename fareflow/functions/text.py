"""String functions: URL parts and slugs, all as JVM-side column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scheme prefixes removed before the host is read.
URL_SCHEMES = ["android-app://", "http://", "https://"]


def _strip_schemes(url: Column, schemes=URL_SCHEMES) -> Column:
    out = url
    for scheme in schemes:
        out = F.replace(out, F.lit(scheme), F.lit(""))
    return out


def url_host(url: Column) -> Column:
    """Host of a URL: schemes removed, cut at the first '/', then at the first '?'."""
    return F.split_part(F.split_part(_strip_schemes(url), F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column) -> Column:
    """Path of a URL after the first '/' (or before the first '?'), cut at '?'.

    The scheme is a part of the text here, so 'https://a/b' gives '/a/b'. p = position of the first '/', or if none the position of the
    first '?' minus 1; the path is the text after position p, cut at the first '?'.
    A URL with neither character gives the whole URL (p is then -1).
    """
    pos = F.coalesce(F.nullif(F.instr(url, "/"), F.lit(0)), F.instr(url, "?") - 1)
    n = F.length(url) - pos
    tail = F.when(n <= 0, F.lit("")).otherwise(F.right(url, n))
    return F.split_part(tail, F.lit("?"), F.lit(1))


def url_parameter(url: Column, name: str) -> Column:
    """Value of query parameter ``name``: text after ``name=`` up to '&', null if empty.

    Substring match: a longer parameter ending in ``name`` also matches.
    """
    value = F.split_part(F.split_part(url, F.lit(f"{name}="), F.lit(2)), F.lit("&"), F.lit(1))
    return F.nullif(value, F.lit(""))


def slugify(text: Column) -> Column:
    """Lower case; runs of spaces and hyphens to '_'; drop other symbols; '_' before a digit."""
    lowered = F.regexp_replace(F.lower(text), r"[ \-]+", "_")
    cleaned = F.regexp_replace(lowered, r"[^a-z0-9_]+", "")
    return F.when(cleaned.rlike(r"^[0-9]"), F.concat(F.lit("_"), cleaned)).otherwise(cleaned)


def slugify_name(text: str | None) -> str | None:
    """The same slug rule for a Python string, e.g. a column name."""
    if text is None:
        return None
    out = re.sub(r"[ \-]+", "_", text.lower())
    out = re.sub(r"[^a-z0-9_]+", "", out)
    return "_" + out if re.match(r"[0-9]", out) else out

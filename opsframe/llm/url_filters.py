"""Judge URLs by lists of allowed and blocked sites, with joins instead of a scan of all rules for each URL.

A rule names a host and the start of a path; it fits the host and its subdomains. Each URL is expanded into every
suffix of its host with every leading part of its path, no deeper than the deepest rule: a few short expressions,
however long the URL. They meet the rules in an equi-join on the first bytes of a digest, so neither side ships or compares long strings; then
the full digest and the rule's own path confirm the match. Of the fitting rules the longest wins.

A URL without ``://`` (or null) has an empty host and path and fits no rule. Repeated URLs are judged row by row.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BYTES = 4


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column, most_labels: int) -> Column:
    """The ends of the host with up to ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def path_starts(path: Column, most_slashes: int) -> Column:
    """The empty path and everything up to each of the first ``most_slashes`` slashes."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.least(F.lit(most_slashes), F.size(parts) - 1)), lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def _keyed(expression: Column) -> dict[str, Column]:
    digest = F.sha2(expression, 256)
    return {"prefix": F.substring(digest, 1, 2 * PREFIX_BYTES), "digest": digest}


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the winning ``rule`` (host and path, else null) and the ``verdict`` to each row.

    ``rules`` has ``host``, ``path`` and ``verdict``. ``default`` is the verdict of URLs that no rule fits.
    If two rules are equally long, or one is listed with several verdicts, a verdict other than ``default`` wins.
    """
    # A rule's path may end inside a segment: join on the part up to its last slash, compare the rest afterwards.
    anchor = F.concat("host", F.regexp_extract("path", r"(?s)^(.*/)?", 0))
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), F.col("verdict"), *(c.alias(f"rule_{k}") for k, c in _keyed(anchor).items())
    ).distinct()
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    most_labels, most_slashes = max(deepest[0] or 0, 1), max(deepest[1] or 0, 0)
    names = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    row = F.struct(*names, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # The number keeps repeated rows apart while their expressions are gathered again.
    rows = urls.select(F.monotonically_increasing_id().alias("number"), row.alias("row"))
    expressions = (
        rows.select("*", F.explode(host_suffixes(F.col("row.host"), most_labels)).alias("suffix"))
        .select("number", "row", F.explode(F.transform(path_starts(F.col("row.path"), most_slashes), lambda start: F.concat("suffix", start))).alias("expression"))
        .select("number", "row", *(c.alias(k) for k, c in _keyed(F.col("expression")).items()))
    )
    # Only the short prefix is a join key. What it brings together by chance is told apart afterwards.
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("row.path", "rule_path")
    weight = F.when(fits, F.struct(F.length("rule"), F.col("verdict") != default, "rule", "verdict"))
    judged = expressions.join(known, F.col("prefix") == F.col("rule_prefix"), "left").groupBy("number", "row").agg(F.max(weight).alias("best"))
    return judged.select("row.*", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

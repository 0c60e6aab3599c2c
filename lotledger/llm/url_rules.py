"""Match URLs against host and path allowlists and blocklists of any size, using only equi-joins."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotledger.llm.execution import array_literal, pack_row, materialize, unpack_row

HASH_PREFIX_BYTES = 4
# Rules within these limits on size and number of shapes are broadcast to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 2**26
MAX_BROADCAST_SHAPES = 32
# Estimated size of a compiled rule, excluding its text.
_RULE_BYTES = 128

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` (null and ``default`` if none matches).

    ``rules`` has the columns host, path and verdict ('allow' or 'block'). A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then the longer host,
    then 'block'. Each URL is expanded into a host suffix and path prefix for every rule shape (host label count
    and path length). These are joined on a short digest prefix, and matches are verified against the full
    digest. Rules within the broadcast limits use one broadcast join per shape. Above the limits, pages are
    prefiltered by the much smaller list of prefixes, and only the candidates are shuffled to join the rules.

    The host follows the first '://' and has A-Z lowercased; query and fragment are ignored. A null URL
    or one without '://' has an empty host and path, and matches no rule. Rules with no host or an invalid
    verdict are ignored, and a null path is treated as empty. Duplicate pages are preserved.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict is 'allow' or 'block'")
    url = F.coalesce(F.col(url_column), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.select(host.alias("host"), path.alias("path"), pack_row())

    compiled = materialize(_compile_rules(rules))
    # Safe to collect: the number of shapes is bounded by the longest host and path, regardless of the rule count.
    bytes_by_shape = dict(
        compiled.groupBy("shape")
        .agg(F.sum(F.octet_length("claim.rule") + _RULE_BYTES))
        .collect()
    )
    can_broadcast = (
        0 < len(bytes_by_shape) <= MAX_BROADCAST_SHAPES
        and sum(bytes_by_shape.values()) <= MAX_BROADCAST_BYTES
    )
    matched = (_match_rules_per_page if can_broadcast else _match_rules_per_url)(
        parsed, compiled, list(bytes_by_shape)
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("claim.rule"),
    }
    return unpack_row(
        matched, new_columns | {"verdict": F.coalesce("claim.verdict", F.lit(default))}
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _url_digest(host: Column, path: Column) -> Column:
    """Hash the host and path. '?' is a safe separator because neither part of a URL can contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return one row per distinct rule. Conflicting verdicts resolve to 'block', which sorts last."""
    valid = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    normalized = valid.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    deduplicated = normalized.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.select(
        _url_digest(F.col("host"), F.col("path")).alias("digest"),
        F.expr(
            "struct(size(split(host, '[.]')) AS labels, length(path) AS characters) AS shape"
        ),
        F.expr(
            "struct(length(host || path) AS span, length(host) AS depth, verdict, host || path AS rule) AS claim"
        ),
    )


def _url_expression_digest(labels: Column, path_length: Column) -> Column:
    """Hash the last ``labels`` labels of the URL's host and the first ``path_length`` characters of its path."""
    return _url_digest(
        F.call_function("substring_index", F.col("host"), F.lit("."), -labels),
        F.left("path", path_length),
    )


def _digest_prefix() -> Column:
    return F.substring("digest", 1, HASH_PREFIX_BYTES).alias("short")


def _match_rules_per_page(
    pages: DataFrame, rules: DataFrame, shapes: list[Row]
) -> DataFrame:
    """Add the best matching rule as ``claim``. Each page has one join key per shape, so the joins never fan out."""
    pages = pages.withColumn("claim", F.lit(None))
    for labels, path_length in shapes:
        shape_rules = rules.filter(
            f"shape.labels = {labels} AND shape.characters = {path_length}"
        )
        by_prefix = shape_rules.groupBy(_digest_prefix()).agg(
            F.collect_list(F.struct("digest", "claim")).alias("hits")
        )
        probes = pages.withColumn(
            "digest", _url_expression_digest(F.lit(labels), F.lit(path_length))
        ).select("*", _digest_prefix())
        best_match = F.expr(
            "greatest(claim, get(filter(hits, hit -> hit.digest = digest), 0).claim)"
        )
        pages = (
            probes.join(F.broadcast(by_prefix), "short", "left")
            .withColumn("claim", best_match)
            .drop("short", "hits")
        )
    return pages


def _match_rules_per_url(
    pages: DataFrame, rules: DataFrame, shapes: list[Row]
) -> DataFrame:
    """Add ``claim`` for rule sets of any size: resolve each matching (host, path) once, then join back to the pages."""
    shape_array = array_literal(
        [shape.asDict() for shape in shapes], "struct<labels: int, characters: int>"
    )
    digests = F.array_distinct(
        F.transform(
            shape_array,
            lambda shape: _url_expression_digest(shape["labels"], shape["characters"]),
        )
    )
    probes = pages.select("host", "path", F.explode(digests).alias("digest")).select(
        "*", _digest_prefix()
    )
    matches = probes.join(
        materialize(rules.select(_digest_prefix())), "short", "left_semi"
    ).join(rules, "digest")
    best_matches = matches.groupBy("host", "path").agg(F.max("claim").alias("claim"))
    return pages.join(materialize(best_matches), ["host", "path"], "left")

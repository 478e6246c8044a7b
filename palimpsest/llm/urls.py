"""URL filtering by manual rules, with a fallback to learned path templates.

Each host's paths are built into a prefix tree, one level per pass. Variable segments become wildcards, and
branches with similar label distributions are merged, which pools the sparse labels into a few templates.
A template is blocked if nearly all of its labelled pages are bad.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.frames import ascii_lower
from palimpsest.operators.joins import Dimension
from palimpsest.sources.workspace import scratch, stage

# Absolute z-score above which a branch's bad-label rate differs significantly from that of its siblings.
_CRITICAL_Z = 3.0

# Number of bad-label rate bands. Significantly different branches are still merged within the same band.
_BANDS = 4

_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-z])(?=[a-f]*[0-9])[0-9a-f]{8,}(-[0-9a-f]{4,}){0,4}(?![0-9a-z])"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    max_purity: float = 0.7,
    prior_labels: float = 4.0,
    min_urls: int = 5,
    depth: int = 6,
) -> DataFrame:
    """Classify ``page_id, url, bad`` rows as allowed or blocked. ``bad`` is a boolean label, or null if unlabelled.

    Returns ``page_id, url, host, path, rule, verdict, template, purity`` for every row. The longest matching
    rule takes precedence, with ties going to block rules. If no rule matches, a page is blocked when its
    template's ``purity`` exceeds ``max_purity``. Purity is the bad-label rate, smoothed towards the host's rate
    with ``prior_labels`` pseudo-counts; the host's rate is smoothed towards the global rate in the same way.
    Segments with fewer than ``min_urls`` URLs become wildcards, as does everything beyond ``depth`` segments.

    A URL that is null or lacks ``://`` gets an empty host and path, and null ids are passed through. Duplicate
    rows get the same result and are each counted. URLs are never truncated. If there are no labels, every page
    is allowed unless a rule blocks it. Other columns are dropped regardless of name, and empty input produces
    empty output.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id", "url", "bad", ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = stage(urls.withColumn("shape", _path_shape(F.col("path"))))
    with scratch(pages.sparkSession) as temp_dir:
        counts = [
            F.count("*").alias("urls"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        ]
        shapes = _with_templates(
            stage(urls.groupBy("host", "shape").agg(*counts), temp_dir),
            min_urls,
            depth,
            temp_dir,
        )
        purity_dim = Dimension(_with_purity(shapes, prior_labels), "host", "shape")

    scored = purity_dim.join(urls, spread_by=["page_id"]).withColumn(
        "fitting", _match_rule(rules)
    )
    template_verdict = F.when(F.col("purity") > max_purity, "block").otherwise("allow")
    verdict = F.coalesce("fitting.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "url", "host", "path", "fitting.rule", verdict, "template", "purity"
    )


def _match_rule(rules: Iterable[Rule]) -> Column:
    def build_rule_expr(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
        reverse=True,
    )
    return F.coalesce(
        *map(build_rule_expr, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _path_shape(path: Column) -> Column:
    """Normalize a path's slashes and replace its identifiers and numbers with placeholders."""
    segments = F.btrim(F.regexp_replace(path, "/+", "/"), F.lit("/"))
    return F.regexp_replace(
        F.regexp_replace(segments, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _with_templates(
    shapes: DataFrame, min_urls: int, depth: int, temp_dir: str
) -> DataFrame:
    """Assign a template to each path shape by building its host's prefix tree one level at a time."""
    segments = F.regexp_extract_all("shape", F.lit("[^/]+"), 0)
    shapes = shapes.withColumn("template", F.lit(""))
    for level in range(min(depth, shapes.agg(F.max(F.size(segments))).first()[0] or 0)):
        shapes = shapes.withColumn("segment", F.get(segments, level))
        branches = stage(
            _sum_counts(
                shapes.filter("segment is not null"), "host", "template", "segment"
            ),
            temp_dir,
        )
        named = _merge_similar_branches(branches, min_urls).join(
            shapes, "left", spread_by=["shape"]
        )
        node = F.when(F.col("segment").isNotNull(), F.coalesce("name", F.lit("*")))
        shapes = stage(
            named.withColumn("template", F.concat_ws("/", "template", node)).drop(
                "name", "segment"
            ),
            temp_dir,
        )
    suffix = (
        F.when(F.size(segments) > depth, "/**")
        .when(F.size(segments) == 0, "/")
        .otherwise("")
    )
    return shapes.withColumn("template", F.concat("template", suffix))


def _merge_similar_branches(branches: DataFrame, min_urls: int) -> Dimension:
    """Map each frequent branch to a name shared with its statistically similar siblings."""
    parent_totals = Dimension(
        _sum_counts(branches, "host", "template", prefix="all_"), "host", "template"
    )
    frequent_branches = parent_totals.join(
        branches.filter(F.col("urls") >= min_urls), spread_by=["segment"]
    )

    # Two-proportion z-test of this branch against all its siblings combined.
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    label_fraction = F.try_divide("labelled", "all_labelled")
    variance = (
        F.col("labelled") * pooled_rate * (1 - pooled_rate) * (1 - label_fraction)
    )
    is_significant = (
        F.abs(
            F.try_divide(
                F.col("bad") - pooled_rate * F.col("labelled"), F.sqrt(variance)
            )
        )
        > _CRITICAL_Z
    )
    band = F.least(F.floor(_BANDS * F.try_divide("bad", "labelled")), F.lit(_BANDS - 1))
    banded = frequent_branches.withColumn(
        "band", F.when(is_significant, band).otherwise(-1)
    )

    first, last = F.min("segment"), F.max("segment")
    name = F.when(first == last, first).otherwise(
        F.format_string("(%s..%s)", first, last)
    )
    name_dim = Dimension(
        banded.groupBy("host", "template", "band").agg(name.alias("name")),
        "host",
        "template",
        "band",
    )
    named_branches = name_dim.join(banded, spread_by=["segment"]).select(
        "host", "template", "segment", "name"
    )
    return Dimension(named_branches, "host", "template", "segment")


def _with_purity(shapes: DataFrame, prior_labels: float) -> DataFrame:
    def smooth_rate(prior: Column) -> Column:
        return (F.col("bad") + prior_labels * prior) / (
            F.col("labelled") + prior_labels
        )

    global_rate = (
        shapes.agg(
            F.try_divide(F.sum("bad"), F.sum("labelled") + prior_labels)
        ).first()[0]
        or 0.0
    )
    priors = Dimension(
        _sum_counts(shapes, "host").select(
            "host", smooth_rate(F.lit(global_rate)).alias("prior")
        ),
        "host",
    )
    templates = priors.join(
        _sum_counts(shapes, "host", "template"), spread_by=["template"]
    )
    purities = templates.select(
        "host", "template", smooth_rate(F.col("prior")).alias("purity")
    )
    return Dimension(purities, "host", "template").join(
        shapes.select("host", "template", "shape"), spread_by=["shape"]
    )

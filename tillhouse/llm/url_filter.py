"""Classify URLs with explicit rules and a learned tree of path templates, in pure Spark SQL.

Each host has a tree of path segments, built one level at a time. Numbers and identifiers are masked
with wildcards first. At each node, branches whose labels do not differ significantly from their
siblings' are merged into `*`, and the rest are grouped by similar purity. A template's purity (its
fraction of bad pages) is smoothed towards that of its parent's other pages, so no label is counted
twice. Templates with high purity are blocked.

Every row gets a verdict, including duplicates and rows with a null id. A URL that is null or lacks
`://` has an empty host and path. URLs may be of any length: segments beyond the maximum tree depth
are treated as one. Null labels are ignored, and without labels no template is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    translate,
    when,
)

from tillhouse.llm.frames import named, salted_join
from tillhouse.llm.web import extract_host, extract_path, extract_visible_text
from tillhouse.storage import Workspace, checkpoint, workspace

# Words that mark a page as spam wherever they appear in it.
SPAM_WORDS = ("casino", "pills", "porn", "viagra", "xxx")

_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-z])(?=[a-f-]{0,40}[0-9])[0-9a-f][0-9a-f-]{15,}+(?![0-9a-z])"
)
_COUNT_COLUMNS = ("count", "labelled", "bad")


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for building and classifying path templates.

    A branch is split off if it differs from its siblings by at least `z_score` standard errors,
    then merged with others in the same purity band, of which there are `purity_bands`. The parent's
    prior has the weight of `smoothing` labels.
    """

    depth: int = 6
    z_score: float = 3.0
    min_labels: int = 5
    purity_bands: int = 4
    smoothing: float = 4.0
    reject_from: float = 0.7


def classify_urls(
    pages: DataFrame,
    label: Column,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page's URL and return `page_id, host, path, rule, verdict, template, purity`.

    `label` is true for a bad page, false for a good one and null if unknown. The longest matching
    rule takes precedence, with ties broken by longer host and then by rule order. If no rule
    matches, the template's purity determines the verdict.
    """
    urls = checkpoint(
        pages.select(
            named(id_col).alias("page_id"),
            extract_host(named(url_col)).alias("host"),
            extract_path(named(url_col)).alias("path"),
            label.cast("boolean").alias("label"),
        ).withColumn("shape", _mask_path_identifiers(col("path")))
    )
    templates = learn_templates(urls, config)
    template_verdict = when(col("purity") >= config.reject_from, "block").otherwise(
        "allow"
    )
    return (
        salted_join(urls, templates, ["host", "shape"], sizes=templates)
        .withColumn("ruling", _match_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "ruling.rule",
            coalesce("ruling.verdict", template_verdict).alias("verdict"),
            "template",
            "purity",
        )
    )


def learn_templates(
    urls: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Learn `template, purity, count` for each `host` and path `shape` using the `label` column."""
    counts = ("count(*) AS count", "count(label) AS labelled", "count_if(label) AS bad")
    segments = f"array_remove(split(trim(BOTH '/' FROM shape), '/+', {config.depth}), '') AS segments"
    shapes = urls.groupBy("host", "shape").agg(*map(expr, counts))
    with workspace(urls.sparkSession) as staging:
        paths = staging.stage(shapes.selectExpr("*", segments, "'' AS template"))
        global_aggs = (
            "nvl(max(size(segments)), 0)",
            "nvl(sum(bad) / (sum(labelled) + 1), 0)",
        )
        depth, prior = paths.selectExpr(*global_aggs).first()
        hosts = _sum_counts(paths, "host").withColumn("prior", lit(float(prior)))
        hosts = hosts.select(
            "host", "prior", _smoothed_bad_rate(config).alias("purity")
        )
        paths = salted_join(paths, hosts, ["host"])
        for level in range(depth):
            paths = _descend(staging.stage(paths), level, config, staging)
        template = "nvl(nullif(template, ''), '/') AS template"
        return checkpoint(
            paths.selectExpr("host", "shape", template, "purity", "count")
        )


def looks_like_spam(html: Column, spam_words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak label: true if the page has spam words or its text is over 10% symbols."""
    text = extract_visible_text(html)
    symbol_count = regexp_count(text, lit(r"[!#$%&*|~^]"))
    return html.rlike(rf"(?i)\b(?:{'|'.join(spam_words)})\b") | (
        10 * symbol_count > length(text)
    )


def _descend(
    paths: DataFrame, level: int, config: TemplateTreeConfig, staging: Workspace
) -> DataFrame:
    """Assign each path to a child of its node, leaving paths with no more segments unchanged."""
    node_key = ["host", "template"]
    paths = paths.withColumn("segment", get("segments", level))
    active = paths.where("segment IS NOT NULL")
    branches = staging.stage(_sum_counts(active, *node_key, "segment", "prior"))
    nodes = branches.groupBy(*node_key).agg(
        *map(expr, ("sum(labelled) AS all_labelled", "sum(bad) AS all_bad"))
    )
    # The squared z-score of a branch's bad-page rate against that of its siblings.
    z_squared = (
        "try_divide(power(double(bad) * all_labelled - double(labelled) * all_bad, 2)"
        " * all_labelled, double(labelled) * (all_labelled - labelled)"
        " * all_bad * (all_labelled - all_bad))"
    )
    is_significant = (
        f"labelled >= {config.min_labels} AND {z_squared} >= {config.z_score**2}"
    )
    num_bands = config.purity_bands
    band = f"if({is_significant}, least(bad * {num_bands} DIV labelled, {num_bands - 1}), -1)"
    banded = staging.stage(
        salted_join(branches, nodes, node_key).withColumn("band", expr(band))
    )
    name = (
        "CASE WHEN count(*) = 1 THEN min(segment) WHEN band < 0 THEN '*'"
        " ELSE format_string('{%s+%d}', min(segment), count(*) - 1) END AS name"
    )
    children = (
        _sum_counts(
            banded,
            *node_key,
            "band",
            "prior",
            "all_bad",
            "all_labelled",
            more=[expr(name)],
        )
        .withColumn(
            "prior",
            _smoothed_bad_rate(config, "all_bad - bad", "all_labelled - labelled"),
        )
        .select(
            *node_key,
            "band",
            "name",
            "prior",
            _smoothed_bad_rate(config).alias("purity"),
        )
    )
    edges = salted_join(
        banded.select(*node_key, "band", "segment"), children, [*node_key, "band"]
    )
    assigned = salted_join(
        active.drop("prior", "purity"), edges.drop("band"), [*node_key, "segment"]
    )
    assigned = assigned.withColumn("template", concat_ws("/", "template", "name")).drop(
        "name"
    )
    return assigned.unionByName(paths.where("segment IS NULL")).drop("segment")


def _sum_counts(df: DataFrame, *keys: str, more: Sequence[Column] = ()) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), *more
    )


def _smoothed_bad_rate(
    config: TemplateTreeConfig, bad: str = "bad", labelled: str = "labelled"
) -> Column:
    return (expr(bad) + config.smoothing * col("prior")) / (
        expr(labelled) + config.smoothing
    )


def _mask_path_identifiers(path: Column) -> Column:
    """Replace identifiers and numbers with wildcards. Literal `*` and `{` become `_`."""
    sanitized = translate(path, "*{", "__")
    return regexp_replace(
        regexp_replace(sanitized, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the highest-precedence matching `rule` and its `verdict`, or null."""
    match_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    dotted_host = concat(lit("."), "host")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        match_expr = match_expr.when(
            is_match, struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return match_expr

"""Block pages by URL rules and propagate blocks to their aliases, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit

from crescendo.llm.components import connected_components
from crescendo.llm.urls import (
    normalize_url,
    extract_alias_references,
    extract_host,
    extract_path,
    resolve_url,
)
from crescendo.operators.skew import LookupTable
from crescendo.sources.storage import checkpoint


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and blocked_alias for each row of ``pages`` (page_id, url, html).

    ``rules`` has action (allow or block), host and path. A rule matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest matching rule determines the verdict, and allow wins ties.

    Canonical links, meta refresh redirects and the optional crawl log ``redirects`` (source, target) define URL
    aliases. Aliasing is symmetric and transitive, and includes uncrawled URLs. A page with no matching rule is blocked
    if a rule blocks any of its aliases, the smallest of which is its blocked_alias; otherwise it is allowed. An
    explicit allow takes precedence: the URL is never blocked, and blocks do not propagate through it.

    A null URL or one without ``://`` has an empty host and path, and is allowed. Null HTML has no links. Duplicate rows
    and rows with a null id are classified normally. Rules with a null field or an unknown action are ignored, as are
    other columns. Empty input returns an empty result.
    """
    url = col("url").cast("string")
    parsed_pages = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalize_url(url).alias("node"),
        extract_alias_references(col("html").cast("string")).alias("references"),
    )
    parsed_pages = checkpoint(parsed_pages)
    edges = parsed_pages.select("node", explode("references").alias("reference"))
    edges = edges.select(
        "node", resolve_url(col("reference"), col("node")).alias("target")
    )
    if redirects is not None:
        edges = edges.union(redirects.select(normalize_url(col("source")), "target"))
    edges = checkpoint(
        edges.select("node", normalize_url(col("target")).alias("other"))
        .dropna()
        .distinct()
    )

    nodes = (
        edges.selectExpr("explode(array(node, other)) AS node")
        .union(parsed_pages.select("node"))
        .dropna()
        .distinct()
    )
    nodes = checkpoint(
        nodes.withColumns(
            {"host": extract_host(col("node")), "path": extract_path(col("node"))}
        )
    )
    rule_matches = match_longest_rules(
        parsed_pages.select("host", "path").union(nodes.select("host", "path")), rules
    )
    blocked_aliases = _find_blocked_aliases(edges, rule_matches.join(nodes))
    return blocked_aliases.join(
        rule_matches.join(parsed_pages, "left"), "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(action, if(origin IS NULL, 'allow', 'block')) AS verdict",
        "if(action IS NULL, substr(origin, length('://') + 1), NULL) AS blocked_alias",
    )


def match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> LookupTable:
    """Return the longest rule and its action for each distinct host and path with a match. Scales to millions of rules."""
    rules = rules.where("action IN ('allow', 'block') AND path IS NOT NULL").select(
        extract_host(concat(lit("://"), "host")).alias("domain"),
        col("path").alias("prefix"),
        "action",
    )
    rules = LookupTable(rules.where("domain != ''").distinct(), ["domain"])
    max_labels = rules.rows.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domains_expr = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    candidates = rules.join(
        host_paths.distinct().selectExpr(
            "host", "path", f"explode({domains_expr}) AS domain"
        )
    )
    priority_expr = "struct(length(domain || prefix), action = 'allow', domain || prefix AS rule, action)"
    best_matches = (
        candidates.where("startswith(path, prefix)")
        .groupBy("host", "path")
        .agg(expr(f"max({priority_expr}) AS best"))
    )
    return LookupTable(
        best_matches.select("host", "path", "best.rule", "best.action"),
        ["host", "path"],
    )


def _find_blocked_aliases(edges: DataFrame, matched_nodes: DataFrame) -> LookupTable:
    """Map each node that is blocked or connected to a blocked node to its component's smallest blocked node (origin)."""
    linked_nodes = edges.selectExpr("explode(array(node, other)) AS node").distinct()
    allowed = LookupTable(
        matched_nodes.where("action = 'allow'")
        .select("node")
        .join(linked_nodes, "node"),
        ["node"],
    )
    for _ in range(2):
        edges = allowed.join(edges, "left_anti").selectExpr(
            "other AS node", "node AS other"
        )
    components = connected_components(edges)
    blocked = matched_nodes.where("action = 'block'").select("node")
    blocked_components = (
        components.join(blocked).groupBy("component").agg(F.min("node").alias("origin"))
    )
    aliases = (
        LookupTable(blocked_components, ["component"])
        .join(components.rows)
        .select("node", "origin")
    )
    isolated_nodes = components.join(blocked, "left_anti").selectExpr(
        "node", "node AS origin"
    )
    return LookupTable(aliases.union(isolated_nodes), ["node"])

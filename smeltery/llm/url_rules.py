"""URL matching against allow/block rules, from a small mapping or a table with millions of rows.

A rule is a host plus a path prefix, such as `example.org/news/`. It matches that host and all its subdomains.
The longest matching rule takes precedence, with ties broken alphabetically.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.steps import MaterializedTable, materialize_table
from smeltery.operators.joins import join_dimension
from smeltery.validation import require_columns

ALLOW, BLOCK = "allow", "block"

Rules = Mapping[str, str] | DataFrame


def with_matching_rule(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add the best matching `rule` for `host` and `path`, and its `blocked` flag. Both are null if no rule matches.

    A mapping of rules to "allow" or "block" is compiled into one expression, suitable for up to a few hundred
    rules. A DataFrame (rule, verdict) is joined and can be any size. Its null rules are ignored, and
    conflicting verdicts for the same rule resolve to "block".
    """
    matched = (
        _match_by_joins(urls, rules)
        if isinstance(rules, DataFrame)
        else _match_by_expression(urls, rules)
    )
    return matched.withColumns(
        {"rule": F.col("_chosen.rule"), "blocked": F.col("_chosen.blocked")}
    ).drop("_chosen")


def _match_by_expression(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule can only allow or block, not {sorted(invalid_verdicts)}"
        )
    cases = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)
        cases.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(rules[rule] == BLOCK).alias("blocked"),
                ),
            )
        )
    return urls.withColumn(
        "_chosen",
        F.coalesce(*cases, F.lit(None).cast("struct<rule: string, blocked: boolean>")),
    )


def _match_by_joins(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by looking up the rule prefix lengths for each of a URL's domains, then joining on those prefixes.

    This avoids pairing a URL with every rule for its domain, however many there are.
    """
    parsed_rules = _parse_rules(rules)
    lengths = parsed_rules.rows.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    labels = F.split("host", r"\.")
    depths = F.sequence(
        F.lit(1), F.least(F.size(labels), F.lit(parsed_rules.measured["labels"] or 1))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    url_domains = urls.select("host", "path", F.explode(domains).alias("domain"))
    candidates = join_dimension(
        url_domains, materialize_table(lengths, "rule-lengths").rows, ["domain"]
    ).filter("length <= length(path)")
    matches = join_dimension(
        candidates.withColumn("prefix", F.left("path", "length")),
        parsed_rules.rows,
        ["domain", "prefix"],
    )
    best_rule = F.min_by(
        F.struct("rule", "blocked"), F.struct(-F.length("rule"), "rule")
    ).alias("_chosen")
    best_matches = materialize_table(
        matches.groupBy("host", "path").agg(best_rule), "ruled-urls"
    ).rows
    return join_dimension(urls, best_matches, ["host", "path"], "left").select(
        *urls.columns, "_chosen"
    )


def _parse_rules(rules: DataFrame) -> MaterializedTable:
    """Parse distinct rules into `domain`, path `prefix` and `blocked`. The `labels` metric is the maximum domain depth."""
    require_columns(rules, ["rule", "verdict"], "the rules")
    host = F.substring_index("rule", "/", 1)
    verdict = F.coalesce("verdict", F.lit("null"))
    invalid_verdict = F.max(F.when(~verdict.isin(ALLOW, BLOCK), verdict)).alias(
        "unknown"
    )
    parsed = (
        rules.filter("rule IS NOT NULL")
        .groupBy("rule")
        .agg(F.max(verdict == BLOCK).alias("blocked"), invalid_verdict)
        .withColumns(
            {"domain": F.lower(host), "prefix": F.substr("rule", F.length(host) + 1)}
        )
    )
    table = materialize_table(
        parsed,
        "url-rules",
        unknown=F.max("unknown"),
        labels=F.max(F.size(F.split("domain", r"\."))),
    )
    if table.measured["unknown"] is not None:
        raise ValueError(
            f"a rule can only allow or block, not {table.measured['unknown']!r}"
        )
    return table

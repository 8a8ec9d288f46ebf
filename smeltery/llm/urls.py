"""URL filtering with explicit rules, falling back to gradient-boosted trees when no rule matches."""

from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.steps import materialize_table
from smeltery.llm.url_rules import ALLOW, BLOCK, Rules, with_matching_rule
from smeltery.validation import require_columns

# Suffixes to collect statistics for: the top-level domain, the last two host labels and the file extension.
_SUFFIX_PATTERNS = (
    ("host", r"[^.]*+$"),
    ("host", r"[^.]*+\.?[^.]*+$"),
    ("path", r"(?<=\.)[^./]*+$"),
)
_SUFFIX_BUCKETS = 2**16
# Rarer suffixes are treated as unknown, because their block rates would leak the training labels.
_MIN_SUFFIX_URLS = 20
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class TreeSettings:
    """GBT hyperparameters. `max_urls` caps the number of labelled URLs sampled by hash for training."""

    trees: int = 16
    depth: int = 4
    step: float = 0.3
    max_urls: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class UrlModel:
    """URL block rates, overall and per hashed suffix, plus a GBT model unless all labels were identical."""

    block_rate: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls, labelled: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "UrlModel":
        """Train on `url` and the boolean `blocked` label. Suffix statistics use all labelled rows."""
        urls = labelled.filter("blocked IS NOT NULL").select(
            *url_parts(), F.col("blocked").cast("double")
        )
        suffix_counts = (
            urls.select(
                "blocked",
                F.posexplode(F.array(*_suffix_buckets())).alias("kind", "bucket"),
            )
            .groupBy("kind", "bucket")
            .agg(F.count("*").alias("urls"), F.sum("blocked").alias("blocks"))
        )
        suffixes = materialize_table(
            suffix_counts,
            "url-suffixes",
            rate=F.try_divide(F.sum("blocks"), F.sum("urls")),
        )
        block_rate = suffixes.measured["rate"] or 0.0
        base_model = cls(
            block_rate, suffixes.rows.filter(F.col("urls") >= _MIN_SUFFIX_URLS), None
        )
        if block_rate in (0, 1):
            return base_model

        sample = urls.orderBy(F.xxhash64("url", F.lit(settings.seed)), "blocked").limit(
            settings.max_urls
        )
        train_df = base_model._with_features(
            sample.repartition(_TRAINING_TASKS)
        ).select("features", "blocked")
        classifier = GBTClassifier(
            labelCol="blocked", maxIter=settings.trees, maxDepth=settings.depth
        )
        classifier.setParams(stepSize=settings.step, seed=settings.seed)
        return replace(
            base_model,
            trees=classifier.fit(materialize_table(train_df, "url-examples").rows),
        )

    def with_block_score(self, urls: DataFrame) -> DataFrame:
        """Add a `block_score` between 0 and 1. The input must have the `url_parts` columns."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.block_rate))
        scored = self.trees.transform(self._with_features(urls))
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_score")
        )

    def _with_features(self, urls: DataFrame) -> DataFrame:
        features, joined = lexical_features(), urls
        for kind, bucket in enumerate(_suffix_buckets()):
            suffix_stats = self.suffixes.filter(F.col("kind") == kind).select(
                F.struct("*").alias(f"suffix_{kind}")
            )
            suffix = F.col(f"suffix_{kind}")
            joined = joined.join(
                F.broadcast(suffix_stats), bucket == suffix["bucket"], "left"
            )
            features[f"suffix_{kind}_frequency"] = F.log1p(F.zeroifnull(suffix["urls"]))
            features[f"suffix_{kind}_rate"] = F.coalesce(
                suffix["blocks"] / suffix["urls"], F.lit(self.block_rate)
            )
        feature_array = F.array(
            *[feature.cast("double") for feature in features.values()]
        )
        return joined.select(
            *urls.columns, array_to_vector(feature_array).alias("features")
        )


def classify_urls(
    pages: DataFrame, rules: Rules, model: UrlModel | None = None
) -> DataFrame:
    """Return the `host`, `path`, matching `rule`, `verdict` and `block_score` for each row of `pages` (page_id, url).

    `rules` assign "allow" or "block" to a host and path prefix, such as `example.org/news/`. They can be a
    mapping or a DataFrame (see `with_matching_rule`), and the longest match takes precedence.
    Unmatched URLs are classified by `model`. By default it is trained on the URLs labelled by the rules;
    if there are none, all URLs are allowed.

    A null URL, or one without `://`, gets an empty host and path. Each row is classified individually,
    regardless of its ID or any duplicates. Empty input yields empty output, and extra columns are ignored.
    """
    require_columns(pages, ["page_id", "url"], "the pages")
    labelled = with_matching_rule(pages.select("page_id", *url_parts()), rules)
    model = model or UrlModel.fit(labelled)
    is_blocked = F.coalesce("blocked", F.col("block_score") > 0.5)
    return model.with_block_score(labelled).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        "block_score",
    )


def url_parts() -> list[Column]:
    """Return columns for `url` (empty if null), its ASCII-lowercased `host` and its `path`."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return [
        url.alias("url"),
        F.translate(host, uppercase, uppercase.lower()).alias("host"),
        path.alias("path"),
    ]


def lexical_features() -> dict[str, Column]:
    """Return lexical URL features by name, computed from the `url_parts` columns."""
    length = F.greatest(F.length("url"), F.lit(1))
    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    distinct_chars = F.array_distinct(F.regexp_extract_all("url", F.lit("(?s)."), 0))
    char_probs = F.transform(
        distinct_chars, lambda char: 1 - F.length(F.replace("url", char)) / length
    )
    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length(query),
        "host_depth": F.regexp_count("host", F.lit(r"[^.]+")),
        "path_depth": F.regexp_count("path", F.lit(r"[^/]+")),
        "host_hyphens": F.regexp_count("host", F.lit("-")),
        "digit_ratio": F.regexp_count("url", F.lit("[0-9]")) / length,
        "entropy": F.aggregate(
            char_probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        ),
        "parameters": F.regexp_count(query, F.lit(r"[^&]+")),
        "has_fragment": F.col("url").contains("#"),
    }


def _suffix_buckets() -> list[Column]:
    """Return each suffix's hash bucket. Matches start only at label boundaries, keeping the search linear in URL length."""
    suffixes = [
        F.regexp_extract(column, rf"(?<![^.]){pattern}", 0)
        for column, pattern in _SUFFIX_PATTERNS
    ]
    return [F.pmod(F.hash(suffix), F.lit(_SUFFIX_BUCKETS)) for suffix in suffixes]

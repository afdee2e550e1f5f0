"""URL blocklist and allowlist filtering that also blocks the aliases of a blocked page.

Redirects and canonical links identify two addresses as the same page. Connected components over
those links give the alias classes, and blocking any member blocks the whole class, except for
members that a rule explicitly allows. Only addresses are shuffled, never page content.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    raise_error,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from cohortlens.llm import urls
from cohortlens.llm.frames import (
    join_with_auto_broadcast,
    get_quoted_columns,
    text_or_empty,
    use_small_batches,
)
from cohortlens.operators.components import find_connected_components
from cohortlens.operators.joins import skew_join
from cohortlens.workspace import materialise_as_parquet

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_COLUMNS = ["host", "path"]


class UrlFilter:
    """Filters URLs against a rule table of any size with columns `verdict`, `host` and `path`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest matching rule wins, and allow rules win ties. If no rule matches the raw URL, its
    normalised form is tried. If that has no match either, the URL is blocked when any of its
    aliases is blocked, and allowed otherwise.

    A rule without a path matches every path, a rule without a host is ignored, and duplicate rules
    count once. A verdict other than `allow` or `block` raises an error.
    """

    def __init__(self, rules: DataFrame):
        host = urls.ascii_lower(text_or_empty("host"))
        path = text_or_empty("path")
        verdict = col("verdict")
        invalid_verdict_error = raise_error(
            lit(f"The verdict of a rule must be {ALLOW} or {BLOCK}")
        )
        is_allow_rule = when(verdict.isin(ALLOW, BLOCK), verdict == ALLOW).otherwise(
            invalid_verdict_error
        )
        self._rules = materialise_as_parquet(
            rules.filter(host != "")
            .groupBy(host.alias("domain"), path.alias("prefix"))
            .agg(F.max(is_allow_rule).alias("allows"))
        )
        # A host may have millions of rules, but its distinct prefix lengths are bounded by path length.
        self._lengths = materialise_as_parquet(
            self._rules.select("domain", length("prefix").alias("length")).distinct()
        )
        max_labels = F.max(size(split("domain", r"\.")))
        self._n_rules, self._most_labels = self._rules.agg(
            count("*"), max_labels
        ).first()

    @classmethod
    def of(
        cls, spark: SparkSession, rules: Iterable[tuple[str, str, str]]
    ) -> UrlFilter:
        """Create a filter from (verdict, host, path) tuples."""
        rules_df = spark.createDataFrame(
            list(rules), "verdict string, host string, path string"
        )
        return cls(rules_df.coalesce(1))

    def judge(self, pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
        """Return a `verdict` for each row of `pages`, which has `page_id`, `url` and `html`.

        Alias links come from each page's HTML and from the `source` and `target` columns of the
        optional `redirects`, such as a crawler log. Links are undirected, and may form cycles or
        pass through addresses that were never fetched.

        The result also has `page_id`, `host`, `path`, `rule` (the rule matching the raw URL),
        `alias_class` (the smallest address among its aliases) and `blocked_by` (the smallest
        blocked alias, if that caused the block). A URL that is null or lacks `://` has an empty
        host and path and no aliases, and is allowed. Null `html` yields no links, and long
        documents are searched in full. Every row is evaluated regardless of its id. Other columns
        are ignored, and empty input gives an empty result.
        """
        return self._verdicts(pages, redirects).drop("url")

    def remove(self, pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
        """Drop the rows that `judge` blocks, preserving all input columns."""
        blocked_df = self._verdicts(pages, redirects).filter(col("verdict") == BLOCK)
        allowed_df = join_with_auto_broadcast(
            pages,
            materialise_as_parquet(blocked_df.select("url").distinct()),
            "url",
            "left_anti",
        )
        return allowed_df.select(*get_quoted_columns(pages))

    def aliases(self, links: DataFrame) -> DataFrame:
        """Return each aliased `address` with its `alias_class` and that class's `blocked_alias`."""
        edges_df = links.select(
            *(
                urls.address(col(endpoint)).alias(endpoint)
                for endpoint in ("source", "target")
            )
        )
        components_df = find_connected_components(
            materialise_as_parquet(edges_df), "source", "target"
        )
        roots_df = (
            components_df.select("root")
            .distinct()
            .select(col("root").alias("node"), "root")
        )
        members_df = materialise_as_parquet(
            components_df.unionByName(roots_df).toDF("address", "alias_class")
        )
        parsed_members_df = members_df.withColumns(_host_and_path_columns())
        block_matches_df = self.fitting_rules(parsed_members_df).filter(~col("allows"))
        blocked_classes_df = (
            skew_join(
                parsed_members_df, block_matches_df, _HOST_PATH_COLUMNS, "left_semi"
            )
            .groupBy("alias_class")
            .agg(F.min("address").alias("blocked_alias"))
        )
        return skew_join(members_df, blocked_classes_df, "alias_class", "left")

    def fitting_rules(self, host_paths: DataFrame) -> DataFrame:
        """Return the winning `rule` and its `allows` flag per distinct matched `host` and `path`.

        Each row is expanded to its domain suffixes and the prefix lengths of their rules, so both
        joins are equi-joins and a row is never paired with a non-matching rule.
        """
        label_counts = sequence(lit(1), lit(self._most_labels or 1))
        domain_suffixes = transform(
            label_counts,
            lambda n: call_function("substring_index", col("host"), lit("."), -n),
        )
        domains_df = host_paths.select(
            *_HOST_PATH_COLUMNS,
            explode(array_distinct(domain_suffixes)).alias("domain"),
        )
        candidates_df = (
            join_with_auto_broadcast(
                domains_df, self._lengths, "domain", table_rows=self._n_rules
            )
            .filter(col("length") <= length("path"))
            .withColumn("prefix", left("path", "length"))
        )
        rule = concat("domain", "prefix")
        precedence = struct(length(rule).alias("length"), "allows", rule.alias("rule"))
        return (
            join_with_auto_broadcast(
                candidates_df,
                self._rules,
                ["domain", "prefix"],
                table_rows=self._n_rules,
            )
            .groupBy(*_HOST_PATH_COLUMNS)
            .agg(F.max(precedence).alias("best"))
            .select(*_HOST_PATH_COLUMNS, "best.rule", "best.allows")
        )

    def _verdicts(self, pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
        use_small_batches(pages.sparkSession)
        links_df = urls.extract_alias_links(pages)
        if redirects is not None:
            links_df = links_df.unionByName(redirects.select("source", "target"))
        url = col("url")
        normalised_columns = [f"usual_{name}" for name in _HOST_PATH_COLUMNS]
        urls_df = materialise_as_parquet(
            pages.select("page_id", "url", urls.address(url).alias("address"))
            .withColumns({"host": urls.host(url), "path": urls.path(url)})
            .withColumns(
                dict(zip(normalised_columns, _host_and_path_columns().values()))
            )
        )
        matches_df = materialise_as_parquet(
            self.fitting_rules(
                urls_df.select(*_HOST_PATH_COLUMNS).union(
                    urls_df.select(*normalised_columns)
                )
            )
        )
        normalised_matches_df = matches_df.drop("rule").toDF(
            *normalised_columns, "usually_allows"
        )
        joined_df = skew_join(
            skew_join(urls_df, matches_df, _HOST_PATH_COLUMNS, "left"),
            normalised_matches_df,
            normalised_columns,
            "left",
        )
        rule_allows = coalesce("allows", "usually_allows")
        is_allowed = coalesce(rule_allows, col("blocked_alias").isNull())
        return skew_join(joined_df, self.aliases(links_df), "address", "left").select(
            "page_id",
            "url",
            *_HOST_PATH_COLUMNS,
            "rule",
            when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
            coalesce("alias_class", "address").alias("alias_class"),
            when(rule_allows.isNull(), col("blocked_alias")).alias("blocked_by"),
        )


def _host_and_path_columns() -> dict:
    url = concat(lit("://"), "address")
    return {"host": urls.host(url), "path": urls.path(url)}

"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule is indexed by its rarest required token: of the literal tokens that every matching URL must contain, the one
found in the fewest URLs. A URL's tokens select a few candidate rules, and only those rules' regexes are evaluated.
"""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    inline,
    length,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    to_json,
    transform,
    translate,
    zeroifnull,
)

from serieslake.llm.frames import (
    with_lookup_columns,
    with_derived_columns,
    evaluate_once,
)
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "struct<verdict: string, host: string, path: string>"

HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
TOKEN_REGEX = r"[A-Za-z0-9]+"
# Skip tokens adjacent to a wildcard, since they may match only part of a URL token.
WHOLE_TOKEN_REGEX = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
# Sentinel token added to every URL and rule, so that rules without a whole token can still be looked up.
ANY_TOKEN = ""
# About 200 rules. Spark map lookups are linear scans, so a join is faster for a larger index.
MAX_INLINE_BYTES = 2**15


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for `apply_url_rules` from (verdict, host, path) tuples. Read large rule sets from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules)).cast(
        f"array<{RULE_SCHEMA}>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_inline_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to `pages`, which must have `page_id` and `url`.

    A rule has a `verdict`, a `host` and a `path`. It matches URLs on that host or any subdomain whose path starts with
    the rule's path. A `*` matches any characters within the host or the path. The longest matching rule takes
    precedence, and block rules win ties. If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` gets an empty host and path. Duplicate rows each get a verdict, and duplicate
    rules have no effect. A null rule path is treated as empty, and rules with a null host or verdict are ignored.

    An index of up to `max_inline_bytes` is inlined in the query plan to avoid shuffling the pages. A larger index is
    joined to the URL tokens, with the same result.
    """
    host = _ascii_lower(_extract_url_part(1))
    path = _extract_url_part(2)
    key = struct("page_id", "url")
    address = concat(host, path)
    addresses = pages.select(key.alias("key"), address.alias("address"))
    tokens = addresses.withColumn(
        "token", explode(_extract_tokens(col("address"), TOKEN_REGEX))
    )
    index = materialize(_build_rule_index(rules, tokens))

    def build_output_columns(best_rule: Column) -> dict[str, Column]:
        verdict = coalesce(best_rule["verdict"], lit(default))
        return {
            "host": host,
            "path": path,
            "rule": best_rule["rule"],
            "verdict": verdict,
        }

    if (
        index.agg(zeroifnull(F.sum(octet_length(to_json("rules"))))).first()[0]
        <= max_inline_bytes
    ):
        return with_derived_columns(
            pages,
            evaluate_once(
                address, partial(_match_rules_by_map, _to_map_literal(index))
            ),
            build_output_columns,
        )
    return with_lookup_columns(
        pages,
        key,
        _match_rules_by_join(index, tokens),
        lambda match: build_output_columns(match["best"]),
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build an inverted index that groups `rules` by their rarest `token`. Entries that sort higher take precedence.

    Only tokens that appear in rules are counted. Rules that require a token found in no URL are dropped.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    entry = struct(
        length(concat(host, path)).alias("length"),
        (col("verdict") == BLOCK).alias("blocks"),
        concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
    )
    required_tokens = _extract_tokens(
        concat(host, lit("/"), path, lit("*")), WHOLE_TOKEN_REGEX
    )
    valid_rules = rules.dropna(subset=["verdict", "host"])
    rule_tokens = materialize(
        valid_rules.select(
            entry.alias("entry"), explode(required_tokens).alias("token")
        )
    )
    occurrences = lookup_join(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        "token",
        "left_semi",
    )
    token_sort_key = struct(
        zeroifnull("count").alias("urls"), -length("token"), "token"
    )
    return (
        rule_tokens.join(occurrences.groupBy("token").count(), "token", "left")
        .groupBy("entry")
        .agg(F.min(token_sort_key).alias("rarest"))
        .filter(col("rarest.urls") > 0)
        .groupBy(col("rarest.token").alias("token"))
        .agg(collect_list("entry").alias("rules"))
    )


def _to_map_literal(index: DataFrame) -> Column:
    """Collect a small index into a map literal from token to rules."""
    map_df = index.agg(
        map_from_entries(collect_list(struct("token", "rules"))).alias("index")
    )
    return from_json(
        lit(map_df.select(to_json("index")).first()[0]), map_df.schema["index"].dataType
    )


def _match_rules_by_map(index: Column, address: Column) -> Column:
    candidates = flatten(
        array_compact(
            transform(_extract_tokens(address, TOKEN_REGEX), lambda token: index[token])
        )
    )
    return array_max(F.filter(candidates, lambda rule: rlike(address, rule["regex"])))


def _match_rules_by_join(index: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the `best` rule for each `key` that matches at least one rule."""
    candidates = lookup_join(tokens, index, "token").select(
        "key", "address", explode("rules").alias("entry")
    )
    matches = candidates.filter(rlike("address", "entry.regex"))
    return matches.groupBy("key").agg(
        F.max(col("entry").dropFields("regex")).alias("best")
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_REGEX, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return array_union(regexp_extract_all(text, lit(pattern), 0), array(lit(ANY_TOKEN)))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))

"""Reports on model mapping rule coverage, with suggestions for new rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import fold, normalize_whitespace
from lotledger.operators.keyed import aggregate, join_group_aggregates, latest_per_key
from lotledger.operators.layout import evaluate_once
from lotledger.plans.models import with_canonical_model, with_matching_rules
from lotledger.sources.scratch import stage

# Matches one word of a model name, such as 'Roadster', 'RX-7' or '2.4+'.
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*+\+?"
_WORD_KEY = ["make_key", "word"]


def unmapped_models(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the model spellings that match no rule, ranked by listing count within each make."""
    unmapped = (
        with_canonical_model(listings, rules)
        .filter("rule_id IS NULL")
        .withColumn("model_key", fold("model_raw"))
    )
    spellings = stage(
        aggregate(
            unmapped.filter("model_key != ''"),
            ["make_key", "model_key"],
            "count(*) AS listing_count",
            "count(DISTINCT source_site) AS site_count",
            "max(auction_end_date) AS last_end_date",
            "min(id) AS example_id",
            "min_by(model_raw, id) AS example_model",
        )
    )
    # Rank each make's distinct counts to keep window partitions small: n listings yield at most sqrt(2n) of them.
    rank_window = "PARTITION BY make_key ORDER BY listing_count DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    ranks = aggregate(
        spellings, ["make_key", "listing_count"], "count(*) AS tied"
    ).selectExpr(
        "make_key",
        "listing_count",
        f"int(1 + coalesce(sum(tied) OVER ({rank_window}), 0)) AS rank_in_make",
    )
    return join_group_aggregates(
        spellings, ranks, ["make_key", "listing_count"]
    ).select(*spellings.columns, "rank_in_make")


def rule_usage(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the listings where each rule matches, is applied, or is overridden by a rule for another model.

    ``first_rival`` is the lowest ID among the overriding rules.
    """
    matches = evaluate_once(
        with_matching_rules(listings, rules), "matching_rules"
    ).selectExpr("get(matching_rules, 0) AS winner", "inline(matching_rules)")
    usage = aggregate(
        matches,
        ["rule_id"],
        "count(*) AS matched",
        "count_if(rule_id = winner.rule_id) AS won",
        "count_if(model != winner.model) AS overruled",
        "min(winner.rule_id) FILTER (WHERE model != winner.model) AS first_rival",
    )
    return (
        rules.select("rule_id")
        .join(usage, "rule_id", "left")
        .fillna(0, ["matched", "won", "overruled"])
    )


def suggest_rules(
    listings: DataFrame,
    rules: DataFrame,
    generic_min_makes: int = 5,
    min_support_ratio: int = 3,
) -> DataFrame:
    """Suggest rules for unmapped model spellings, one row per make and token.

    Words are clustered within each make: a word is assigned to another that is one edit away and at
    least ``min_support_ratio`` times as frequent. Words shared by ``generic_min_makes`` or more makes
    are treated as trim levels and ignored. Each unmapped spelling then selects its word with the most
    frequent cluster center. Words that appear as a complete model name take priority over generation
    codes, which never do. A suggestion is an 'alias' or 'misspelling' of the cluster's majority
    model, or a 'new model'.
    """
    normalized = with_canonical_model(listings, rules).withColumn(
        "spelling", normalize_whitespace("model_raw")
    )
    spellings = aggregate(
        normalized, ["make_key", "spelling", "model"], "count(*) AS listings"
    )
    words = stage(_explode_words(spellings))
    clusters = _cluster_misspellings(
        stage(_vocabulary(words, generic_min_makes)), min_support_ratio
    )
    candidates = join_group_aggregates(
        words.filter("model IS NULL").drop("model", "written"), clusters, _WORD_KEY
    )
    best_candidates = latest_per_key(
        candidates,
        ["make_key", "spelling"],
        ["centre.stands_alone", "centre.support", F.length("word"), "word"],
    )
    suggestions = aggregate(
        best_candidates,
        [*_WORD_KEY, "written", "centre"],
        "sum(listings) AS listing_count",
        "count(*) AS spelling_count",
        "max_by(spelling, struct(listings, spelling)) AS example_model",
    )
    return suggestions.selectExpr(
        "make_key",
        "written AS token",
        "coalesce(centre.model, centre.written) AS model_normalized",
        """CASE WHEN word != centre.word THEN 'misspelling'
                WHEN centre.model IS NOT NULL THEN 'alias'
                ELSE 'new model' END AS kind""",
        "listing_count",
        "spelling_count",
        "example_model",
    )


def _explode_words(spellings: DataFrame) -> DataFrame:
    """Explode spellings into one row per word, in original and lower case, excluding words in the make name."""
    pattern = F.lit(_WORD_PATTERN)
    raw_word = F.explode(F.array_distinct(F.regexp_extract_all("spelling", pattern, 0)))
    words = spellings.withColumn("written", raw_word).withColumn(
        "word", F.lower("written")
    )
    return words.filter(
        ~F.array_contains(F.regexp_extract_all("make_key", pattern, 0), words["word"])
    )


def _vocabulary(words: DataFrame, generic_min_makes: int) -> DataFrame:
    """Return the listing count, most common form and majority model for each make and non-generic word."""
    most_common_form_expr = "max_by(written, struct(listings, written)) AS written"
    standalone_expr = "any(spelling = written) AS stands_alone"
    per_model = aggregate(
        words,
        [*_WORD_KEY, "model"],
        "sum(listings) AS listings",
        most_common_form_expr,
        standalone_expr,
    )
    vocabulary = aggregate(
        per_model,
        _WORD_KEY,
        "sum(listings) AS support",
        most_common_form_expr,
        "any(stands_alone) AS stands_alone",
        "IF(2 * max(listings) > sum(listings), max_by(model, listings), NULL) AS model",
    )
    generic_words = aggregate(vocabulary, ["word"], "count(*) AS makes").filter(
        f"makes >= {generic_min_makes}"
    )
    return vocabulary.join(generic_words, "word", "left_anti")


def _cluster_misspellings(vocabulary: DataFrame, min_support_ratio: int) -> DataFrame:
    """Assign each word a cluster ``centre``: the much more frequent word it misspells, or the word itself.

    Uses symmetric delete matching: words one edit apart are equal after deleting a character from
    either or both. Each word is compared only with the most frequent word per deletion variant,
    avoiding an all-pairs comparison. Variants are hashed to keep rows small for long words.
    """
    deletion_hashes = "transform(sequence(1, length(word)), i -> xxhash64(left(word, i - 1) || substr(word, i + 1)))"
    variants = vocabulary.selectExpr(
        *_WORD_KEY,
        "written",
        "struct(support, word, written, model, stands_alone) AS entry",
        f"explode(array_union(array(xxhash64(word)), {deletion_hashes})) AS form",
    )
    most_frequent = aggregate(variants, ["make_key", "form"], "max(entry) AS rival")
    # Codes of equal length, such as 'K5' and 'K7', are different models regardless of frequency.
    is_not_model_code = "length(word) != length(rival.word) OR word NOT RLIKE '[0-9]'"
    is_misspelling = f"rival.support >= {min_support_ratio} * entry.support AND ({is_not_model_code})"
    candidates = join_group_aggregates(variants, most_frequent, ["make_key", "form"])
    return aggregate(
        candidates,
        [*_WORD_KEY, "written"],
        f"max(IF({is_misspelling}, rival, entry)) AS centre",
    )

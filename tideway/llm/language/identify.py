"""Bayesian language identification combining a document's text, declared language and URL.

posterior(language) ~ P(text | language) * P(declared | language) * P(language | address)

The last two factors are estimated from the corpus, where each row votes for its text-only
prediction. Vote counts are smoothed hierarchically: host towards domain, domain towards suffix,
and suffix towards the corpus. The text likelihood therefore dominates for long texts, while short
texts depend on the declared language and the URL prior.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    exists,
    exp,
    get,
    inline,
    lit,
    log,
    map_from_entries,
    struct,
    transform,
    when,
)

from tideway.llm.core.expressions import let
from tideway.llm.core.frames import materialize_lookup_table, utf8_bytes
from tideway.llm.language.text_model import TextModel, language_class_index
from tideway.llm.language.web import extract_url_levels, parse_primary_language
from tideway.session import materialize

_URL_LEVELS = ("suffix", "domain", "host")
# Pseudo-count of the parent prior: a level's own votes outweigh it beyond this many.
_SMOOTHING_VOTES = 10


def identify_languages(
    docs: DataFrame,
    declared: Column,
    address: Column,
    min_confidence: float = 0.65,
    max_languages: int = 256,
) -> DataFrame:
    """Add the most probable ``language``, its posterior ``confidence``, and a ``kept`` flag.

    ``declared`` is a language tag and ``address`` is a URL or host; each is ignored when null.
    The classifier is trained on all rows with a declared language. Languages outside the
    ``max_languages`` most frequent share one class, which is resolved by the row's declared tag.

    ``language`` is null if the text has no letters (including null and empty texts) or if the
    uniform baseline outscores every class, as it always does when no row declares a language.
    ``kept`` is true if ``language`` is not null and ``confidence`` is at least ``min_confidence``.

    Texts are not truncated. Ties go to the most frequently declared language. Duplicate rows each
    cast a vote, but a row's own vote is left out of its URL-level counts. Ids are not used, and
    empty input returns an empty DataFrame.
    """
    url_keys = dict(zip(_URL_LEVELS, extract_url_levels(address), strict=True))
    features = docs.select(
        struct("*").alias("row"),
        utf8_bytes().alias("text"),
        parse_primary_language(declared).alias("declared"),
        *(key.alias(level) for level, key in url_keys.items()),
    )
    model = TextModel.fit(features, max_languages)
    language_codes = lit(model.languages).cast("array<string>")
    num_classes = len(model.languages) + 1

    likelihoods = col("likelihoods")
    has_letters = exists(likelihoods, lambda score: score != 0)
    features = features.withColumn(
        "likelihoods", model.log_likelihoods(features)
    ).withColumns(
        {
            "vote": when(has_letters, _argmax(likelihoods)),
            "claim": language_class_index(col("declared"), model.languages),
        }
    )
    votes = materialize(
        features.groupBy(*_URL_LEVELS, "claim", "vote").count(), "language-votes"
    )
    votes = votes.filter(col("vote").isNotNull())
    class_priors, agreement_rate = _estimate_priors_and_agreement(votes, num_classes)

    prior = lit(class_priors)
    for level in _URL_LEVELS:
        features = features.join(_count_votes(votes, level), level, "left")
        prior = _smooth_prior(prior, col(f"{level}_tally"))
    posterior = _posterior(prior, agreement_rate, num_classes)
    top_prediction = when(
        has_letters, let(posterior, lambda p: struct(_argmax(p), array_max(p)))
    )
    predictions = features.select(
        "*", inline(array(top_prediction)).alias("number", "probability")
    )

    class_idx = col("number")
    language = when(class_idx == col("claim"), col("declared")).otherwise(
        get(language_codes, class_idx)
    )
    output_cols = {
        "language": language,
        "confidence": when(language.isNotNull(), col("probability")).otherwise(0.0),
        "kept": language.isNotNull() & (col("probability") >= min_confidence),
    }
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*output_cols).columns
    ]
    return predictions.select(
        *passthrough_cols, *(value.alias(name) for name, value in output_cols.items())
    )


def drop_unidentified(docs: DataFrame, declared: Column, address: Column) -> DataFrame:
    """Filter to the rows ``identify_languages`` flags as ``kept``, preserving the input columns."""
    nested = docs.select(
        "text",
        struct("*").alias("document"),
        declared.alias("tag"),
        address.alias("address"),
    )
    identified = identify_languages(nested, col("tag"), col("address"))
    return identified.filter("kept").select("document.*")


def _argmax(scores: Column) -> Column:
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _estimate_priors_and_agreement(
    votes: DataFrame, num_classes: int
) -> tuple[list[float], float]:
    """Estimate class priors and the declared/predicted agreement rate, with Laplace smoothing."""
    agrees = (col("claim") == col("vote")).alias("agrees")
    class_counts = Counter(range(num_classes))
    agreement_counts = Counter([True, False])
    for vote, agreement, count in votes.groupBy("vote", agrees).sum("count").collect():
        class_counts[vote] += count
        agreement_counts[agreement] += count
    class_priors = [
        class_counts[class_idx] / class_counts.total()
        for class_idx in range(num_classes)
    ]
    return class_priors, agreement_counts[True] / (
        agreement_counts[True] + agreement_counts[False]
    )


def _count_votes(votes: DataFrame, level: str) -> DataFrame:
    class_counts = map_from_entries(collect_list(struct("vote", "count")))
    vote_stats = struct(F.sum("count").alias("all"), class_counts.alias("by_class"))
    counts = votes.groupBy(level, "vote").agg(F.sum("count").alias("count"))
    return materialize_lookup_table(
        counts.groupBy(level).agg(vote_stats.alias(f"{level}_tally")), f"{level}-votes"
    )


def _smooth_prior(parent_prior: Column, vote_stats: Column) -> Column:
    """Return a level's leave-one-out posterior mean, with its parent as the Dirichlet prior."""

    def smooth_probability(parent_prob: Column, class_idx: Column) -> Column:
        own_vote = (class_idx == col("vote")).cast("int")
        other_class_votes = coalesce(
            vote_stats["by_class"][class_idx] - own_vote, lit(0)
        )
        other_total_votes = coalesce(vote_stats["all"] - 1, lit(0))
        return (other_class_votes + _SMOOTHING_VOTES * parent_prob) / (
            other_total_votes + _SMOOTHING_VOTES
        )

    return transform(parent_prior, smooth_probability)


def _posterior(prior: Column, agreement_rate: float, num_classes: int) -> Column:
    def log_joint(class_prior: Column, class_idx: Column) -> Column:
        mislabel_prob = (1 - agreement_rate) / max(num_classes - 1, 1)
        declared_likelihood = when(class_idx == col("claim"), agreement_rate).otherwise(
            mislabel_prob
        )
        return (
            col("likelihoods")[class_idx] + log(declared_likelihood) + log(class_prior)
        )

    def softmax(logits: Column, max_logit: Column) -> Column:
        exp_sum = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        return let(
            exp_sum,
            lambda normalizer: transform(
                logits, lambda logit: exp(logit - max_logit) / normalizer
            ),
        )

    joint_log_probs = transform(prior, log_joint)
    return let(
        joint_log_probs,
        lambda logits: let(
            array_max(logits), lambda max_logit: softmax(logits, max_logit)
        ),
    )

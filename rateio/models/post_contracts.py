"""Predict a post's contract from its text, which usually names the client or the site.

Each word, word bigram and character n-gram is a feature (the `clue` column) that votes for its most frequent contract.
Features with higher purity and support get more weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.conventions import UNMAPPED
from rateio.plans.partitioning import repartition_for_fan_out, skew_join
from rateio.plans.scratch import materialize

# Character n-grams let misspelled words still contribute to the prediction.
_NGRAM_LENGTH = 5
# Vote weight is smoothed purity raised to this power, so one discriminative feature outweighs many weak ones.
_SHARPNESS = 3
_WORD_WEIGHT = 8


def predict_contracts(post_keys: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return a `predicted_contract` and `confidence` for each of `post_keys` and each labelled key in the lookup.

    Labelled keys get leave-one-out predictions, so agreement with `known_contract` is a fair measure of accuracy,
    and a mismatch flags the lookup entry for review.
    """
    labels = lookup.filter(f"contract != '{UNMAPPED}'").selectExpr(
        "post_key", "contract AS known_contract"
    )
    keys = materialize(
        post_keys.filter("post_key != ''")
        .select("post_key")
        .join(labels, "post_key", "full"),
        "keys",
    )
    votes = (
        _leave_one_out(
            skew_join(_extract_features(keys), _count_features(labels), ["clue"])
        )
        .selectExpr(
            "post_key",
            "choice.contract",
            "-choice.negated / (n_keys + 0.5D) AS purity",
            # Integer weights keep the score deterministic regardless of summation order.
            f"CAST(ceil(1e9 * pow(purity, {_SHARPNESS})) AS BIGINT) * IF(clue LIKE '~%', 1, {_WORD_WEIGHT}) AS weight",
        )
        .groupBy("post_key", "contract")
        .agg(F.expr("sum(weight) AS score"), F.expr("max(purity) AS purity"))
        .groupBy("post_key")
        .agg(
            F.expr("min(struct(-score AS negated, contract, purity)) AS best"),
            F.expr("sum(score) AS all_scores"),
        )
    )
    return keys.join(votes, "post_key", "left").selectExpr(
        "post_key",
        "known_contract",
        "best.contract AS predicted_contract",
        "-best.negated / all_scores * best.purity AS confidence",
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out accuracy on labelled keys and the majority-class baseline accuracy."""
    return (
        predictions.filter("known_contract IS NOT NULL")
        .groupBy("known_contract")
        .agg(
            F.expr("count(*) AS n_keys"),
            F.expr("count_if(predicted_contract = known_contract) AS n_right"),
        )
        .selectExpr(
            "coalesce(sum(n_keys), 0) AS n_labelled",
            "sum(n_right) / sum(n_keys) AS held_out_accuracy",
            "max(n_keys) / sum(n_keys) AS commonest_contract_accuracy",
        )
    )


def _extract_features(keys: DataFrame) -> DataFrame:
    """Return one row per key and distinct feature. Every key has the empty feature, a majority-class prior."""
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, place) -> words[place] || ' ' || word)"
    char_ngrams_sql = f"transform(regexp_extract_all(post_key, '(?=([A-Z]{{{_NGRAM_LENGTH}}}))', 1), run -> '~' || run)"
    return (
        repartition_for_fan_out(keys, "post_key")
        .withColumn("words", F.expr("regexp_extract_all(post_key, '[A-Z0-9]+', 0)"))
        .selectExpr(
            *keys.columns,
            f"explode(array_distinct(concat(array(''), words, {bigrams_sql}, {char_ngrams_sql}))) AS clue",
        )
    )


def _count_features(labels: DataFrame) -> DataFrame:
    """Return each feature's key count and top two contracts. Leaving out one key cannot move the third to the top."""
    counts = _extract_features(labels).groupBy("clue", "known_contract").count()
    top_contracts = (
        counts.withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY clue ORDER BY count DESC, known_contract)"
            ),
        )
        .filter("place <= 2")
        .groupBy("clue")
        .agg(
            F.expr("collect_list(struct(count, known_contract AS contract)) AS leaders")
        )
    )
    return top_contracts.join(
        counts.groupBy("clue").agg(F.expr("sum(count) AS n_keys")), "clue"
    )


def _leave_one_out(features: DataFrame) -> DataFrame:
    """Add each feature's most frequent contract as `choice`, excluding the key's own label from the counts."""
    adjusted_count_sql = "struct(IF(leader.contract = known_contract, 1, 0) - leader.count AS negated, leader.contract AS contract)"
    return features.withColumns(
        {
            "choice": F.expr(
                f"array_min(transform(leaders, leader -> {adjusted_count_sql}))"
            ),
            "n_keys": F.expr("n_keys - IF(known_contract IS NULL, 0, 1)"),
        }
    ).filter("n_keys > 0")

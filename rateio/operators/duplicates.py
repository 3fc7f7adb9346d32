"""Detect duplicate and near-duplicate reports, which would pay the same people twice.

Neither job requires collecting all of a report's records in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.functions.money import record_totals
from rateio.plans.ordering import with_running_total
from rateio.plans.partitioning import repartition_for_fan_out, skew_join
from rateio.plans.scratch import materialize

MIN_SIMILARITY = 0.8

_PAYMENT_KEYS = ["tax_id", "amount"]
_PAIR_SIDE_SQL = "struct(size, report_id, n_chunks)"
_COPIES_PER_CHUNK = 256

# Approximate maximum number of a report's payments held in one row or window partition.
_SLICE = 4096


def find_identical_reports(records: DataFrame) -> DataFrame:
    """Return reports that have the same records as another report, ignoring row order."""
    content_keys = ["fingerprint", "n_records", "total_amount"]
    reports = materialize(
        records.groupBy("report_id").agg(
            _fingerprint("name, tax_id, post, amount"), *record_totals()
        ),
        "fingerprints",
    )
    groups = (
        reports.groupBy(*content_keys)
        .agg(
            F.expr("min(report_id) AS group_report_id"), F.expr("count(*) AS n_copies")
        )
        .filter("n_copies > 1")
    )
    duplicates = skew_join(reports, groups, content_keys)
    return duplicates.select(
        "report_id", "group_report_id", "n_copies", "n_records", "total_amount"
    )


def find_similar_report_pairs(records: DataFrame) -> DataFrame:
    """Return report pairs whose payments (distinct tax ID and amount) have a Jaccard similarity of at least 0.8.

    There are no false negatives. Reports with identical payments are deduplicated to one representative (`original`).
    Representatives are compared only if they share one of their rarest payments, so common payments do not generate
    candidate pairs.
    """
    payments = materialize(
        records.filter("tax_id != ''").select("report_id", *_PAYMENT_KEYS).distinct(),
        "payments",
    )
    fingerprints = payments.groupBy("report_id").agg(
        F.expr("count(*) AS size"), _fingerprint("tax_id, amount")
    )
    groups = fingerprints.groupBy("fingerprint", "size").agg(
        F.expr("min(report_id) AS original"),
        F.expr(f"ceil(count(*) / {_COPIES_PER_CHUNK}) AS n_chunks"),
    )
    reports = materialize(
        skew_join(fingerprints, groups, ["fingerprint", "size"]).drop("fingerprint"),
        "copies",
    )
    representatives = reports.filter("report_id = original").drop("original")

    shared_payments = _get_shared_payments(
        skew_join(payments, representatives, ["report_id"])
    )
    self_pairs = representatives.selectExpr(
        f"{_PAIR_SIDE_SQL} AS a", "a AS b", "size AS n_shared"
    )
    return _expand_pairs_to_duplicates(
        _filter_by_similarity(
            _generate_candidate_pairs(shared_payments), shared_payments
        ).unionByName(self_pairs),
        reports,
    )


def _fingerprint(columns: str) -> Column:
    """Build an order-independent aggregate that fingerprints a multiset of rows using the sums of two 64-bit hashes.

    The collision probability for two different multisets is about 2^-128.
    """
    hash_sums_sql = ", ".join(
        f"sum(CAST(xxhash64({seed}, {columns}) AS DECIMAL(28, 0)))" for seed in range(2)
    )
    return F.expr(f"concat_ws('/', {hash_sums_sql}) AS fingerprint")


def _get_shared_payments(payments: DataFrame) -> DataFrame:
    """Return payments that occur in more than one report, each as a 64-bit hash with its report count (`spread`)."""
    report_counts = (
        payments.groupBy(*_PAYMENT_KEYS)
        .agg(F.expr("count(*) AS spread"))
        .filter("spread > 1")
    )
    shared_payments = skew_join(payments, report_counts, _PAYMENT_KEYS).withColumn(
        "payment", F.xxhash64(*_PAYMENT_KEYS)
    )
    return materialize(shared_payments.drop(*_PAYMENT_KEYS), "shared_payments")


def _generate_candidate_pairs(shared_payments: DataFrame) -> DataFrame:
    """Return pairs of a smaller report `a` and a larger `b` that pass the prefix filter (Xiao et al., WWW 2008).

    With payments globally ordered by ascending frequency, similar reports have at least 4/5 of the larger and 8/9 of
    the smaller remaining at their first shared payment. A payment with the same predecessor in both cannot be the
    first, so each near-duplicate pair is generated about once rather than once per payment.
    """
    order = ["spread", "payment"]
    ranked = with_running_total(
        shared_payments, F.lit(1), "place", keys=["report_id"], order=order
    )
    prefixes = materialize(
        ranked.withColumn("n_left", F.expr("group_total - place + 1"))
        .filter(f"n_left >= {MIN_SIMILARITY} * size")
        .withColumn(
            "before",
            F.expr(
                f"lag(payment) OVER (PARTITION BY report_id, place DIV {_SLICE} ORDER BY place)"
            ),
        ),
        "rarest_payments",
    )
    short_prefixes = prefixes.filter(
        f"(1 + {MIN_SIMILARITY}) * n_left >= 2 * {MIN_SIMILARITY} * size"
    )
    pairs = skew_join(
        repartition_for_fan_out(short_prefixes, "report_id").selectExpr(
            "payment", f"{_PAIR_SIDE_SQL} AS a", "before AS before_a"
        ),
        prefixes.selectExpr("payment", f"{_PAIR_SIDE_SQL} AS b", "before AS before_b"),
        ["payment"],
    )
    is_candidate_sql = f"(before_a = before_b) IS NOT TRUE AND a < b AND a.size >= {MIN_SIMILARITY} * b.size"
    return pairs.filter(is_candidate_sql).select("a", "b").distinct()


def _filter_by_similarity(
    candidates: DataFrame, shared_payments: DataFrame
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold, with `n_shared`.

    Both reports are hash-partitioned into as many slices as the larger one needs, then compared slice by slice. The
    slice count is a power of two, so each report is stored with at most two different slice counts.
    """

    def slice_count_sql(size_sql: str) -> str:
        return f"shiftleft(1L, CAST(greatest(ceil(log2({size_sql} / {_SLICE})), 0) AS INT))"

    slice_options_sql = f"array_distinct(array({slice_count_sql('size')}, {slice_count_sql(f'ceil(size / {MIN_SIMILARITY})')}))"
    slices = materialize(
        shared_payments.selectExpr(
            "report_id", "payment", f"explode({slice_options_sql}) AS n_slices"
        )
        .groupBy("report_id", "n_slices", F.expr("pmod(payment, n_slices) AS slice"))
        .agg(F.expr("collect_list(payment) AS payments")),
        "payment_slices",
    )
    pairs = candidates.selectExpr("*", f"{slice_count_sql('b.size')} AS n_slices")
    pairs = pairs.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS slice")
    for side in "ab":
        side_slices = slices.withColumnRenamed("payments", f"of_{side}")
        pairs = skew_join(
            pairs.withColumn("report_id", F.col(f"{side}.report_id")),
            side_slices,
            slices.columns[:-1],
        )
    return (
        pairs.groupBy("a", "b")
        .agg(F.expr("sum(size(array_intersect(of_a, of_b))) AS n_shared"))
        .filter(f"n_shared >= {MIN_SIMILARITY} * (a.size + b.size - n_shared)")
    )


def _expand_pairs_to_duplicates(pairs: DataFrame, reports: DataFrame) -> DataFrame:
    """Expand each pair of representatives to all their duplicates. Large duplicate groups are processed in chunks."""
    for side in "ab":
        duplicates = reports.selectExpr(
            "original",
            "pmod(xxhash64(report_id), n_chunks) AS chunk",
            f"report_id AS of_{side}",
        )
        chunks = pairs.selectExpr(
            "*",
            f"{side}.report_id AS original",
            f"explode(sequence(0, {side}.n_chunks - 1)) AS chunk",
        )
        pairs = (
            repartition_for_fan_out(chunks, "original", "chunk")
            .join(duplicates, ["original", "chunk"])
            .drop("original", "chunk")
        )
    return pairs.filter("a != b OR of_a < of_b").selectExpr(
        "least(of_a, of_b) AS report_id_a",
        "greatest(of_a, of_b) AS report_id_b",
        "n_shared",
        "n_shared / (a.size + b.size - n_shared) AS similarity",
    )

"""Track mapping changes across versions and their impact on the reports.

The version log is small and does not grow with the data, so per-post windows and arrays stay small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.conventions import UNMAPPED
from rateio.functions.money import money_sum, record_totals
from rateio.operators.mapping import Mappings, look_up_contracts, find_valid_headers
from rateio.plans.components import link_to_hubs, with_components
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize


def build_contract_history(mappings: Mappings) -> DataFrame:
    """Build an SCD Type 2 history: one row per post and run of consecutive default versions with the same contract."""
    window = "OVER (PARTITION BY origin ORDER BY saved_at, mapping_id)"
    timeline = mappings.usable_defaults().selectExpr(
        "mapping_id",
        "saved_at",
        f"row_number() {window} AS version_no",
        f"lead(saved_at) {window} AS replaced_at",
    )
    return (
        skew_join(mappings.lookups(), timeline, ["mapping_id"])
        .selectExpr(
            "*",
            "lead(version_no) OVER (PARTITION BY post_key ORDER BY version_no) = version_no + 1 AS stays_listed",
            "version_no - row_number() OVER (PARTITION BY post_key, contract ORDER BY version_no) AS run",
        )
        .withColumn(
            "ending",
            F.expr(
                "CASE WHEN stays_listed THEN 'moved' WHEN replaced_at IS NOT NULL THEN 'dropped' END"
            ),
        )
        .groupBy("post_key", "contract", "run")
        .agg(
            F.expr("min_by(mapping_id, version_no) AS from_mapping_id"),
            F.expr("min(saved_at) AS valid_from"),
            F.expr("max_by(replaced_at, version_no) AS valid_to"),
            F.expr("max_by(ending, version_no) AS ended_by"),
        )
        .select(
            "post_key",
            "from_mapping_id",
            "contract",
            "valid_from",
            "valid_to",
            "ended_by",
        )
    )


def get_changed_keys(
    existing: DataFrame, lookups: DataFrame, mapping_ids: list[int]
) -> DataFrame:
    """Return the new state of each key changed by applying `mapping_ids`, in order, to the `existing` mapping table."""
    updates = lookups.groupBy("post_key").agg(
        F.expr("map_from_entries(collect_list((mapping_id, contract))) AS given")
    )
    return (
        existing.join(updates, "post_key", "full")
        .withColumn("ids", F.lit(mapping_ids).cast("array<bigint>"))
        .withColumn(
            "states",
            F.expr(
                "array_prepend(transform(ids, id -> given[id]), IF(is_active, contract, NULL))"
            ),
        )
        .withColumn(
            "changes",
            F.expr(
                "filter(ids, (id, place) -> states[place] IS DISTINCT FROM states[place + 1])"
            ),
        )
        .filter("size(changes) > 0")
        .selectExpr(
            "post_key",
            "element_at(array_compact(states), -1) AS contract",
            "element_at(states, -1) IS NOT NULL AS is_active",
            "coalesce(first_mapping_id, changes[0]) AS first_mapping_id",
            "element_at(changes, -1) AS changed_mapping_id",
            "coalesce(n_changes, 0) + size(changes) AS n_changes",
        )
    )


def find_contract_reassignments(
    assigned_records: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return the contracts in each report that would gain or lose records if they were reassigned using `lookup`."""
    post_totals = assigned_records.groupBy("report_id", "post_key", "contract").agg(
        *record_totals()
    )
    return (
        look_up_contracts(post_totals, lookup, name="new_contract")
        .selectExpr(
            "report_id",
            "n_records",
            "total_amount",
            "contract != new_contract AS moves",
            "stack(2, contract, false, new_contract, true) AS (contract, is_after)",
        )
        .groupBy("report_id", "contract")
        .agg(
            F.expr("sum(IF(moves AND is_after, n_records, 0)) AS n_in"),
            F.expr("sum(IF(moves AND NOT is_after, n_records, 0)) AS n_out"),
            F.expr("sum(IF(is_after, n_records, 0)) AS n_records"),
            money_sum("IF(is_after, total_amount, 0)", "total_amount"),
        )
        .filter("n_in + n_out > 0")
        .selectExpr(
            "report_id",
            "contract",
            """CASE WHEN n_records = 0 THEN 'removed'
                    WHEN n_records = n_in AND n_out = 0 THEN 'created'
                    ELSE 'rewritten' END AS outcome""",
            "* EXCEPT (report_id, contract)",
        )
    )


def resolve_upload_mappings(uploads: DataFrame, mappings: Mappings) -> DataFrame:
    """Resolve each upload's mapping (its own, or else the default at upload time) and flag whether it is usable."""
    timeline = (
        mappings.defaults().selectExpr("collect_list((saved_at, mapping_id))").scalar()
    )
    default_id_sql = "array_max(filter(timeline, version -> version.saved_at <= uploaded_at)).mapping_id"
    return (
        uploads.withColumn("timeline", timeline)
        .selectExpr(
            "report_id", f"coalesce(mapping_id, {default_id_sql}) AS mapping_id"
        )
        .join(find_valid_headers(mappings.sheet_rows), "mapping_id", "left")
        .selectExpr("report_id", "mapping_id", "post_idx IS NOT NULL AS mapping_ok")
    )


def with_mapping_status(
    export_status: DataFrame, upload_mappings: DataFrame
) -> DataFrame:
    """Add `used_mapping_id`, and set the status to 'bad_mapping' or 'no_upload' for reports with no usable mapping."""
    error_detail_sql = """CASE WHEN mapping_ok IS NULL THEN 'the report is not in the upload log'
                    WHEN mapping_id IS NULL THEN 'no default mapping had been saved by then'
                    ELSE 'its mapping is absent or lacks a required column' END"""
    return export_status.join(upload_mappings, "report_id", "left").selectExpr(
        "report_id",
        "mapping_id AS used_mapping_id",
        "CASE WHEN mapping_ok THEN status WHEN NOT mapping_ok THEN 'bad_mapping' ELSE 'no_upload' END AS status",
        *(
            f"IF(mapping_ok, {metric}, NULL) AS {metric}"
            for metric in ("n_records", "n_withheld", "withheld_amount")
        ),
        f"IF(mapping_ok, detail, {error_detail_sql}) AS detail",
    )


def replay_uploads(
    assigned_totals: DataFrame, uploads: DataFrame, mappings: Mappings
) -> DataFrame:
    """Recompute each upload's metrics with its original mapping and count records whose contract has since changed."""
    upload_mappings = materialize(resolve_upload_mappings(uploads, mappings), "runs")
    post_totals = skew_join(
        assigned_totals, upload_mappings.filter("mapping_ok"), ["report_id"]
    )
    metrics = (
        look_up_contracts(
            post_totals, mappings.lookups(), name="given", within=["mapping_id"]
        )
        .groupBy("report_id")
        .agg(
            F.expr("sum(n_records) AS n_records"),
            F.expr(f"count(DISTINCT nullif(given, '{UNMAPPED}')) AS n_contracts"),
            F.expr(f"sum(IF(given = '{UNMAPPED}', n_records, 0)) AS n_unmapped"),
            F.expr("sum(IF(given != contract, n_records, 0)) AS n_changed"),
        )
    )
    metric_exprs = (
        f"IF(mapping_ok, coalesce({metric}, 0), NULL) AS {metric}"
        for metric in metrics.columns[1:]
    )
    replayed = upload_mappings.join(metrics, "report_id", "left")
    return replayed.selectExpr(
        "report_id", "mapping_id AS used_mapping_id", "mapping_ok", *metric_exprs
    )


def contract_families(
    default_lookups: DataFrame, current_id: int, ledger_totals: DataFrame
) -> DataFrame:
    """Group contracts into families (connected components linked by reassigned posts) and sum each family's cost."""
    post_contracts = materialize(
        default_lookups.filter(f"contract != '{UNMAPPED}'")
        .groupBy("post_key", "contract")
        .agg(F.expr(f"bool_or(mapping_id = {current_id}) AS is_current")),
        "holdings",
    )
    contracts = post_contracts.groupBy("contract").agg(
        F.expr("bool_or(is_current) AS is_current")
    )
    members = with_components(
        contracts, "contract", link_to_hubs(post_contracts, "contract", ["post_key"])
    )
    families = (
        members.join(
            ledger_totals.groupBy("contract").agg(money_sum("total_amount", "amount")),
            "contract",
            "left",
        )
        .groupBy("component")
        .agg(
            F.expr("min(contract) AS family_name"),
            F.expr("count(*) AS family_size"),
            money_sum("amount", "family_amount"),
        )
    )
    contract_families = skew_join(members, families, ["component"])
    return contract_families.select(
        "contract", "family_name", "family_size", "is_current", "family_amount"
    )

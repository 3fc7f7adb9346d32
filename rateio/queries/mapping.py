"""Queries that load and validate the post-to-contract mapping and track its versions."""

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.inputs import Inputs
from rateio.jobs.mapping_draft import write_draft
from rateio.jobs.mapping_upkeep import ContractOutputs, merge_new_versions
from rateio.operators import mapping, mapping_changes, posts
from rateio.plans.concurrency import run_concurrently
from rateio.queries import output_folder
from rateio.sinks.tables import publish


def scan_mapping_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw post, post key and contract for each row of every valid mapping sheet."""
    return mapping.parse_mapping_entries(Inputs(spark, data_dir).table("mapping_rows"))


def load_mapping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a lookup with one contract per post for each version with a valid header. Writes the `lookups` table."""
    return publish(
        mapping.build_lookups(scan_mapping_sheet(spark, data_dir)),
        f"{output_folder(spark, output)}/lookups",
    )


def mapping_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapping version's validity and post count, and flag the current version."""
    return Inputs(spark, data_dir).mappings.status()


def audit_mapping_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ignored mapping entries, especially duplicate posts with conflicting contracts."""
    return mapping.find_ignored_entries(Inputs(spark, data_dir).table("mapping_rows"))


def mapping_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each post's contract history with validity intervals. Writes the `history` table."""
    history = mapping_changes.build_contract_history(Inputs(spark, data_dir).mappings)
    return publish(history, f"{output_folder(spark, output)}/history")


def merge_mapping_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge new mapping versions into a stored table of all posts ever registered."""
    return merge_new_versions(
        Inputs(spark, data_dir).mappings, output_folder(spark, output)
    )


def draft_mapping_workbook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a draft mapping workbook with a suggestion for each unregistered post, then read it back."""
    inputs = Inputs(spark, data_dir)
    counts, lookup = inputs.with_lookup(
        lambda: posts.get_most_common_spellings(inputs.reports.records())
    )
    entries = posts.build_draft_entries(
        counts, lookup, inputs.mappings, inputs.current_mapping_id
    )
    return write_draft(entries, lookup, output_folder(spark, output))


def replay_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each upload with its original mapping and compare against the result under the current mapping."""
    inputs = Inputs(spark, data_dir)
    return mapping_changes.replay_uploads(
        inputs.assigned_totals(), inputs.uploads, inputs.mappings
    )


def rerun_after_mapping_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store per-contract outputs under the previous mapping, apply the current one, and return those to resend."""
    inputs = Inputs(spark, data_dir)

    def load_previous_lookup() -> DataFrame:
        previous_versions = inputs.mappings.usable_defaults().filter(
            f"mapping_id != {inputs.current_mapping_id}"
        )
        return mapping.materialize_lookup(
            inputs.mappings.sheet(mapping.get_latest_mapping_id(previous_versions))
        )

    reports, previous_lookup, current_lookup = run_concurrently(
        spark, lambda: inputs.reports, load_previous_lookup, lambda: inputs.lookup
    )
    outputs = ContractOutputs(spark, output_folder(spark, output))
    outputs.store(mapping.assign_contracts(reports.records(), previous_lookup))
    return outputs.update(current_lookup)


def contract_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts linked by renames or post reassignments into families, with each family's total cost."""
    inputs = Inputs(spark, data_dir)
    ledger_totals = inputs.ledger_totals()
    return mapping_changes.contract_families(
        inputs.mappings.default_lookups(), inputs.current_mapping_id, ledger_totals
    )

"""Parse, version and apply the mapping from work posts to contracts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.conventions import MAPPING_CONTRACT_HEADER, MAPPING_POST_HEADER, UNMAPPED
from rateio.errors import MappingError
from rateio.functions.text import text_key, trimmed
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

MISSING_COLUMNS_MESSAGE = f"its first row must name the columns {MAPPING_POST_HEADER} and {MAPPING_CONTRACT_HEADER}"


def find_valid_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return the post and contract column indexes of each sheet with both in row 0, using the last of duplicates."""

    def last_index_sql(header: str) -> str:
        return f"CAST(size(titles) - nullif(array_position(reverse(titles), '{header}'), 0) AS INT)"

    return (
        sheet_rows.filter("row_no = 0")
        .withColumn("titles", F.transform("cells", lambda cell: F.lower(trimmed(cell))))
        .selectExpr(
            "mapping_id",
            f"{last_index_sql(MAPPING_POST_HEADER)} AS post_idx",
            f"{last_index_sql(MAPPING_CONTRACT_HEADER)} AS contract_idx",
        )
        .filter("post_idx IS NOT NULL AND contract_idx IS NOT NULL")
    )


def parse_mapping_entries(sheet_rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse each row below a valid header into its raw `post`, `post_key` and trimmed `contract` (null if empty).

    The header table holds only three numbers per sheet, so it is broadcast to avoid shuffling the sheet rows.
    """
    field_cols = (
        F.expr(f"get(cells, {field}_idx) AS {field}") for field in ("post", "contract")
    )
    return (
        sheet_rows.filter("row_no > 0")
        .join(F.broadcast(find_valid_headers(sheet_rows)), "mapping_id")
        .select("mapping_id", "row_no", *field_cols, *extra_cols)
        .withColumns(
            {
                "post_key": text_key("post"),
                "contract": F.when(F.expr("contract != ''"), trimmed("contract")),
            }
        )
    )


def build_lookups(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by version and `post_key`, keeping the first that has both a post and a contract."""
    return (
        entries.filter("post_key != '' AND contract IS NOT NULL")
        .groupBy("mapping_id", "post_key")
        .agg(
            F.expr("min_by(contract, row_no) AS contract"),
            F.expr("min(row_no) AS row_no"),
        )
    )


def materialize_lookup(sheet_rows: DataFrame) -> DataFrame:
    """Materialize the (`post_key`, `contract`) lookup of a single sheet so that joins have size statistics."""
    return materialize(
        build_lookups(parse_mapping_entries(sheet_rows)).select("post_key", "contract"),
        "lookup",
    )


def find_ignored_entries(sheet_rows: DataFrame) -> DataFrame:
    """Return the entries excluded from the lookups, each with its `reason` and the entry kept instead."""
    entries = parse_mapping_entries(sheet_rows)
    lookups = build_lookups(entries).withColumnsRenamed(
        {"row_no": "winning_row_no", "contract": "winning_contract"}
    )
    reason_sql = """CASE WHEN post_key = '' THEN 'no_post'
                     WHEN contract IS NULL THEN 'no_contract'
                     WHEN contract = winning_contract THEN 'repeat'
                     ELSE 'conflict' END AS reason"""
    return (
        skew_join(entries, lookups, ["mapping_id", "post_key"], "left")
        .filter("row_no IS DISTINCT FROM winning_row_no")
        .selectExpr(
            "mapping_id",
            "row_no",
            "post_key",
            "contract",
            reason_sql,
            "winning_row_no",
            "winning_contract",
        )
    )


def assign_contracts(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add `post_key` and `contract` to `records`. The input is scanned twice.

    Each distinct `post` is normalized and looked up once. The result is materialized and joined back on `post`.
    """
    post_contracts = materialize(
        assign_contracts_to_totals(records.select("post").distinct(), lookup),
        "spellings",
    )
    return skew_join(records, post_contracts, ["post"], "left").select(
        *records.columns, "post_key", "contract"
    )


def assign_contracts_to_totals(
    totals: DataFrame, lookup: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add `post_key` and `contract` to rows that are already aggregated by `post`."""
    return look_up_contracts(
        totals.withColumn("post_key", text_key("post")), lookup, within=within
    )


def look_up_contracts(
    df: DataFrame,
    lookup: DataFrame,
    key_col: str = "post_key",
    name: str = "contract",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the column `name` with the contract for `key_col`, or `UNMAPPED` if the lookup has no match.

    If the table holds several lookups, `within` lists the extra join keys that select one. The lookup grows with the
    number of posts, so it has no broadcast hint. Spark broadcasts it while its materialized size allows; beyond that,
    adaptive query execution splits skewed partitions.
    """
    contracts = lookup.selectExpr(
        *within, f"post_key AS {key_col}", f"contract AS {name}"
    )
    joined = skew_join(df, contracts, [key_col, *within], "left")
    return joined.withColumn(name, F.expr(f"coalesce({name}, '{UNMAPPED}')"))


@dataclass(frozen=True)
class Mappings:
    """All saved mappings: their sheet rows (`mapping_id`, `row_no`, `cells`) and a small version log."""

    sheet_rows: DataFrame
    versions: DataFrame

    def defaults(self) -> DataFrame:
        """Return the default mapping versions, excluding those uploaded manually for a single run."""
        return self.versions.filter("origin = 'repository'")

    def usable_defaults(self) -> DataFrame:
        """Return the default mapping versions whose sheet has both required columns."""
        return self.defaults().join(
            find_valid_headers(self.sheet_rows), "mapping_id", "left_semi"
        )

    def sheet(self, mapping_id: int | None) -> DataFrame:
        """Return the sheet rows of one version, or an empty DataFrame if `mapping_id` is None."""
        return self.sheet_rows.filter(F.col("mapping_id") == F.lit(mapping_id))

    def lookups(self, mapping_ids: list[int] | None = None) -> DataFrame:
        """Build the lookups of the given versions (all by default), skipping unusable ones."""
        rows = (
            self.sheet_rows
            if mapping_ids is None
            else self.sheet_rows.filter(F.col("mapping_id").isin(mapping_ids))
        )
        return build_lookups(parse_mapping_entries(rows))

    def default_lookups(self) -> DataFrame:
        """Build the lookups of all usable default mapping versions."""
        return skew_join(self.lookups(), self.defaults(), ["mapping_id"], "left_semi")

    def current_id(self) -> int:
        """Return the latest default mapping ID. Raise `MappingError`, with no fallback, if missing or unusable."""
        mapping_id = get_latest_mapping_id(self.defaults())
        if mapping_id is None:
            raise MappingError(
                "There is no default mapping: no version has the origin 'repository'."
            )
        if not find_valid_headers(self.sheet(mapping_id)).first():
            raise MappingError(
                f"The current mapping, version {mapping_id}, is unusable: {MISSING_COLUMNS_MESSAGE}."
            )
        return mapping_id

    def status(self) -> DataFrame:
        """Return the validation status and the row, post and contract counts of each version in either table."""
        row_counts = self.sheet_rows.groupBy("mapping_id").agg(
            F.expr("count_if(row_no > 0) AS n_rows")
        )
        lookup_counts = (
            self.lookups()
            .groupBy("mapping_id")
            .agg(
                F.expr("count(*) AS n_keys"),
                F.expr("count(DISTINCT contract) AS n_contracts"),
            )
        )
        return (
            self.versions.join(row_counts, "mapping_id", "full")
            .join(find_valid_headers(self.sheet_rows), "mapping_id", "left")
            .join(lookup_counts, "mapping_id", "left")
            .selectExpr(
                "mapping_id",
                """CASE WHEN n_rows IS NULL THEN 'empty'
                        WHEN post_idx IS NULL THEN 'missing_columns'
                        ELSE 'ok' END AS status""",
                *(
                    f"coalesce({column}, 0) AS {column}"
                    for column in ("n_rows", "n_keys", "n_contracts")
                ),
            )
            .withColumn(
                "is_current",
                F.equal_null(
                    "mapping_id", F.lit(get_latest_mapping_id(self.defaults()))
                ),
            )
        )


def get_latest_mapping_id(versions: DataFrame) -> int | None:
    """Return the latest `mapping_id`, ordered by `saved_at` and then by ID, or None if `versions` is empty."""
    latest = versions.orderBy(F.desc("saved_at"), F.desc("mapping_id")).first()
    return latest.mapping_id if latest else None

"""Detect license text in documents using only DataFrame operations.

Each text is split into sliding windows of word shingles with 50% overlap. The MinHash bands of each window are joined
to those of the template windows, and candidate templates are verified by exact shingle containment. The cost per word
does not grow with the number of templates.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateio.llm.license_templates import TEMPLATES, Template
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

SHINGLE_WORDS = 3

# Above this total number of template shingles, skip the broadcast hint and let Spark choose the join strategy by size.
_MAX_BROADCAST_SHINGLES = 50_000


@dataclass(frozen=True)
class Banding:
    """LSH settings for templates with a shingle count in `sizes`: `width` shingles per window, `rows` minima per band."""

    width: int
    rows: int
    sizes: range

    @property
    def stride(self) -> int:
        """The offset between consecutive document windows."""
        return self.width // 2

    def least_similarity(self, size: int, percent: int) -> float:
        """Return a lower bound on the best window similarity in a passage with `percent` of a template's shingles.

        Alternate windows tile the passage, so at least one contains a proportional share of the retained shingles.
        Templates have a window at every position, so one of those contains the same shingles.
        """
        n_tiles = math.ceil((size + self.stride - 1) / self.width)
        n_shared = math.ceil(math.ceil(size * percent / 100) / n_tiles)
        return n_shared / (self.width + min(size, self.width) - n_shared)

    def bands_needed(self, size: int, percent: int, miss_probability: float) -> int:
        """Return the number of bands that limits the best window's false negative rate to `miss_probability`."""
        match_prob = self.least_similarity(size, percent) ** self.rows
        return (
            math.ceil(math.log(miss_probability) / math.log1p(-match_prob))
            if match_prob < 1
            else 1
        )


# Short notices use narrow windows because they would cover too little of a wide one. Paragraphs use stricter bands so
# that common phrases alone do not produce candidates.
BANDINGS = (
    Banding(width=4, rows=1, sizes=range(1, 16)),
    Banding(width=8, rows=2, sizes=range(16, 1 << 31)),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    percent: int = 80,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Find document-template pairs where the document contains at least `percent` of the template's distinct shingles.

    Returns one row per pair with `doc_id`, `license`, `template` (its index), `n_shared` shingles, `containment`,
    `first_word` (zero-based position of the first shared shingle) and `is_best`, which is false if another license in
    the same family is a better match.

    Words are case-insensitive runs of letters and digits. A passage that matches a template with some words replaced is
    missed with at most `miss_probability`; there are no false positives. Null and empty texts produce no rows. Rows
    with the same `doc_id` are reported once, using their best match. Other columns are ignored.
    """
    template_structs = [
        F.struct(
            F.lit(index).alias("template"),
            *(F.lit(value).alias(key) for key, value in entry._asdict().items()),
        )
        for index, entry in enumerate(templates)
    ]
    if not template_structs:
        raise ValueError("There are no templates to look for.")
    catalog = _with_shingles(
        docs.sparkSession.range(0, 1, 1, 1).select(
            F.inline(F.array(*template_structs))
        ),
        hashed=False,
    )
    sizes = [
        row.size for row in catalog.select(F.size("shingles").alias("size")).collect()
    ]
    if 0 in sizes:
        raise ValueError(
            f"Template {sizes.index(0)} has fewer than {SHINGLE_WORDS} words."
        )
    prepare_lookup = (
        F.broadcast
        if sum(sizes) <= _MAX_BROADCAST_SHINGLES
        else lambda df: materialize(df, "templates")
    )

    band_matches = []
    for banding in BANDINGS:
        template_ids = [
            index for index, size in enumerate(sizes) if size in banding.sizes
        ]
        if template_ids:
            n_bands = max(
                banding.bands_needed(sizes[index], percent, miss_probability)
                for index in template_ids
            )
            template_bands = _explode_bands(
                catalog.filter(F.col("template").isin(template_ids)),
                "template",
                banding,
                n_bands,
                stride=1,
            )
            doc_bands = _explode_bands(docs, "doc_id", banding, n_bands, banding.stride)
            band_matches.append(
                doc_bands.join(prepare_lookup(template_bands.distinct()), "band")
            )
    candidates = (
        functools.reduce(DataFrame.unionByName, band_matches)
        .select("doc_id", "template")
        .distinct()
        .groupBy(F.struct("doc_id").alias("doc"))
        .agg(F.collect_list("template").alias("templates"))
    )
    template_shingles = catalog.select(
        "template", "license", "family", F.array_distinct("shingles").alias("wanted")
    )
    return _verify_candidates(
        docs,
        materialize(candidates, "license-candidates"),
        prepare_lookup(template_shingles),
        percent,
    )


def _explode_bands(
    texts: DataFrame, key_col: str, banding: Banding, n_bands: int, stride: int
) -> DataFrame:
    """Return a (`key_col`, `band`) row per window and band. These rows exist only in the codegen loop over each text."""
    last_start = F.greatest(F.size("shingles") - banding.width + stride - 1, F.lit(0))
    windows = (
        _with_shingles(texts.select(key_col, "text"), hashed=True)
        .select(
            key_col,
            "shingles",
            F.explode(F.sequence(F.lit(0), last_start, F.lit(stride))).alias("start"),
        )
        .withColumn(
            "salt",
            F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in range(n_bands)))),
        )
    )
    # Pad windows that run past the end with the last shingle, which does not change their minima.
    positions = [
        F.least(F.col("start") + offset, F.size("shingles") - 1)
        for offset in range(banding.width)
    ]
    salted = [
        F.get("shingles", position).bitwiseXOR(F.col("salt")) for position in positions
    ]
    minima = [
        F.least(*(F.xxhash64(value.bitwiseXOR(row)) for value in salted))
        for row in range(banding.rows)
    ]
    return windows.filter(F.col("start") < F.size("shingles")).select(
        key_col, F.xxhash64(*minima).alias("band")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, template_shingles: DataFrame, percent: int
) -> DataFrame:
    texts = skew_join(
        docs.select(F.struct("doc_id").alias("doc"), "text"), candidates, ["doc"]
    )
    overlaps = (
        _with_shingles(texts, hashed=False)
        .select("doc.doc_id", "shingles", F.explode("templates").alias("template"))
        .join(template_shingles, "template")
        .withColumn("shared", F.array_intersect("shingles", "wanted"))
    )
    match = F.struct(
        F.size("shared").alias("n_shared"),
        (F.array_position("shingles", F.get("shared", 0)) - 1).alias("first_word"),
    )
    matches = (
        overlaps.groupBy(
            "doc_id", "license", "family", "template", F.size("wanted").alias("size")
        )
        .agg(F.max(match).alias("match"))
        .select("*", "match.*")
        .filter(100 * F.col("n_shared") >= percent * F.col("size"))
        .withColumn("containment", F.col("n_shared") / F.col("size"))
    )
    score = F.struct("containment", "n_shared")
    license_max, family_max = (
        F.max(score).over(Window.partitionBy("doc_id", group))
        for group in ("license", "family")
    )
    return matches.select(
        "doc_id",
        "license",
        "template",
        "n_shared",
        "containment",
        "first_word",
        (license_max == family_max).alias("is_best"),
    )


def _with_shingles(texts: DataFrame, *, hashed: bool) -> DataFrame:
    """Add `shingles`: the word n-grams of `text` of length `SHINGLE_WORDS`, in order, as hashes or strings."""

    def build_shingle(_: Column, start: Column) -> Column:
        words = [F.get("words", start + offset) for offset in range(SHINGLE_WORDS)]
        return F.xxhash64(*words) if hashed else F.concat_ws(" ", *words)

    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    last_words = F.slice("words", SHINGLE_WORDS, F.size("words"))
    return texts.withColumn("words", words).withColumn(
        "shingles", F.transform(last_words, build_shingle)
    )

"""Exact substring deduplication of a corpus, using prefix doubling on a sparse suffix array.

About one suffix in seventy is sampled, based on content (see `suffix_sample`). Spark ranks these by increasingly long
prefixes: it pairs each rank with that of the suffix 1, 2, 4, ... seeds ahead, sorts the pairs and re-ranks them (Manber
and Myers, 1993). A suffix drops out as soon as it is unique or its rank covers its core (Dementiev et al., 2008).

Windows can only match if their cores do. If the flanks also match, all windows of the two anchors are duplicates.
Where the flanks differ, at the edges of a repeat, the windows are split into shorter runs and then single windows.
The result therefore equals that of a full suffix array. Seeds and flanks are compared by 64-bit hashes.
"""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateio.llm.steps import materialize_step
from rateio.llm.suffix_sample import WindowGeometry, sample_suffixes
from rateio.llm.texts import TextBatch, map_texts
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

# Texts are keyed by a 96-bit hash, so exact copies are deduplicated and document ids need not be unique.
_TEXT_KEYS = ["text_key", "text_check"]
_CORE_KEYS = ["rank", "n_seeds", "extension"]
_SUFFIX_SCHEMA = (
    "text_key BIGINT, text_check INT, number INT, n_seeds INT, rank BIGINT, flank_hash BIGINT,"
    " first INT, last INT, origin INT, core_end INT"
)
_BATCH_BYTES = 1 << 18


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs elsewhere in the corpus.

    Returns one row per input row with `doc_id`, `n_bytes`, `removed` (maximal spans, as `start` and `end` UTF-8 byte
    offsets) and `kept` (the remaining bytes). A span boundary may fall inside a character. All occurrences are removed,
    including those that overlap or lie in the same text, and duplicate rows count as repeats of each other. Null text
    is treated as empty. Other columns are ignored.
    """
    geometry = WindowGeometry(min_bytes)
    text = F.coalesce("text", F.lit(""))
    keys = F.xxhash64(text).alias("text_key"), F.hash(text).alias("text_check")
    texts = docs.select("doc_id", text.cast("binary").alias("text"), *keys)
    joined = skew_join(
        texts, materialize_step(_removed_runs, texts, geometry), _TEXT_KEYS, "left"
    )
    removed = F.coalesce("removed", F.array())
    n_bytes = F.octet_length("text")
    starts = F.array_prepend(removed["end"], 0)
    ends = F.array_append(removed["start"], n_bytes)
    # Only strings can be concatenated in one pass; the casts change the type without altering the bytes.
    segments = F.zip_with(
        starts, ends, lambda start, end: _slice_bytes("text", start, end).cast("string")
    )
    return joined.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        removed.alias("removed"),
        F.array_join(segments, "").cast("binary").alias("kept"),
    )


def _removed_runs(texts: DataFrame, geometry: WindowGeometry) -> DataFrame:
    levels = [materialize_step(_compare_anchors, texts, geometry)]
    unresolved = materialize_step(
        _with_flanks, levels[0].filter("is_open"), texts, geometry
    )
    for run_length in (geometry.step, 1):
        levels.append(
            materialize_step(
                _compare_flanks, _split_runs(unresolved, run_length, geometry)
            )
        )
        unresolved = levels[-1].filter("is_open")
    spans = (
        level.filter("repeats").select(
            *_TEXT_KEYS, "first", (F.col("last") + geometry.min_bytes).alias("end")
        )
        for level in levels
    )
    return _merge_spans(
        functools.reduce(DataFrame.unionByName, spans).withColumnRenamed(
            "first", "start"
        )
    )


def _compare_anchors(texts: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Run prefix doubling until each rank covers its core, then compare the remaining non-unique anchors."""
    suffixes = materialize_step(_with_repeated_seeds, texts, geometry)
    periodic = suffixes.filter("n_seeds = 0").withColumns(
        {"repeats": F.lit(True), "is_open": F.lit(False)}
    )
    ranked, length = suffixes.filter("n_seeds = 1"), 1
    while not suffixes.filter(F.col("n_seeds") > length).isEmpty():
        suffixes = materialize_step(_double, suffixes, length)
        length *= 2
        ranked = ranked.unionByName(suffixes.filter(F.col("n_seeds") <= length))
    cores = ranked.filter("first <= last").withColumn(
        "extension", F.lit(0).cast("long")
    )
    return (
        _compare_flanks(cores)
        .unionByName(periodic, allowMissingColumns=True)
        .drop("number", "flank_hash")
    )


def _with_repeated_seeds(texts: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Return sampled suffixes with a non-unique first seed, once per distinct text, with its count in `copies`."""

    def sample_partition(
        batches: Iterator[tuple[pa.RecordBatch, TextBatch]],
    ) -> Iterator[list]:
        for record_batch, batch in batches:
            for text_indices, *columns in sample_suffixes(batch, geometry):
                yield [
                    *record_batch.select(_TEXT_KEYS).take(text_indices).columns,
                    *columns,
                ]

    suffixes = materialize(
        map_texts(texts.drop("doc_id"), sample_partition, _SUFFIX_SCHEMA, _BATCH_BYTES),
        "suffixes",
    )
    anchors = suffixes.filter("n_seeds > 0")
    repeated = skew_join(
        anchors,
        anchors.groupBy("rank").count().filter("count > 1"),
        ["rank"],
        "left_semi",
    )
    candidates = repeated.unionByName(suffixes.filter("n_seeds = 0"))
    return candidates.groupBy(*suffixes.columns).agg(F.count("*").alias("copies"))


def _double(suffixes: DataFrame, length: int) -> DataFrame:
    """Extend ranks from `length` seeds to twice as many, capped at the core length, and drop unique suffixes.

    In a suffix's final iteration the two halves may overlap. The partner's core is always long enough for this.
    """
    partners = suffixes.filter(F.col("n_seeds") >= length).selectExpr(
        *_TEXT_KEYS, "number AS partner", "rank AS next_rank"
    )
    active = suffixes.withColumn(
        "offset", F.least(F.lit(length), F.col("n_seeds") - length)
    ).filter("offset > 0")
    pairs = active.withColumn("partner", F.col("number") + F.col("offset")).join(
        partners, [*_TEXT_KEYS, "partner"]
    )
    pairs = materialize(pairs.drop("partner"), "rank-pairs")
    pair_keys = ["rank", "offset", "next_rank"]
    ranks = (
        pairs.groupBy(*pair_keys)
        .agg(F.sum("copies").alias("count"))
        .filter("count > 1")
        .orderBy(*pair_keys)
        .select(*pair_keys, F.monotonically_increasing_id().alias("new_rank"))
    )
    return (
        skew_join(pairs, ranks, pair_keys)
        .drop(*pair_keys)
        .withColumnRenamed("new_rank", "rank")
    )


def _compare_flanks(runs: DataFrame) -> DataFrame:
    """Return the window runs that are fully duplicated (`repeats`) or need a finer comparison (`is_open`).

    A run is open if its core also occurs with different flanks. Among identical runs, only one representative is open.
    """
    location_hash = F.xxhash64(*_TEXT_KEYS, "origin")
    context_keys = [*_CORE_KEYS, "flank_hash"]
    contexts = runs.groupBy(*context_keys).agg(
        F.sum("copies").alias("count"), F.min(location_hash).alias("spokesman")
    )
    core_flags = runs.groupBy(*_CORE_KEYS).agg(
        (F.min("flank_hash") < F.max("flank_hash")).alias("is_mixed")
    )
    matches = skew_join(contexts, core_flags, _CORE_KEYS).filter(
        "count > 1 OR is_mixed"
    )
    return (
        skew_join(runs, matches, context_keys)
        .withColumns(
            {
                "repeats": F.col("count") > 1,
                "is_open": F.col("is_mixed") & (location_hash == F.col("spokesman")),
            }
        )
        .drop("count", "spokesman", "is_mixed", "flank_hash", "copies")
    )


def _with_flanks(
    runs: DataFrame, texts: DataFrame, geometry: WindowGeometry
) -> DataFrame:
    """Add the `left` and `right` flank bytes. Runs are grouped by text so that each text is joined only once."""
    run = F.struct(*_CORE_KEYS, "first", "last", "origin", "core_end")
    runs_by_text = runs.groupBy(*_TEXT_KEYS).agg(F.collect_list(run).alias("runs"))
    flanks = {
        "left": _slice_bytes("text", F.col("first"), F.col("origin")),
        "right": _slice_bytes(
            "text", F.col("core_end"), F.col("last") + geometry.min_bytes
        ),
    }
    with_text = skew_join(texts, runs_by_text, _TEXT_KEYS).select(
        *_TEXT_KEYS, "text", F.inline("runs")
    )
    return with_text.withColumns(flanks).drop("text").distinct()


def _split_runs(
    runs: DataFrame, run_length: int, geometry: WindowGeometry
) -> DataFrame:
    """Split runs every `run_length` windows from their origin, extending each core by the bytes its windows share."""
    first, last, origin, core_end, shift = map(
        F.col, ("first", "last", "origin", "core_end", "back")
    )
    shifts = F.sequence(
        origin - last - (origin - last) % run_length, origin - first, F.lit(run_length)
    )
    new_origin = origin - shift
    new_first = F.greatest(first, new_origin - run_length + 1)
    new_last = F.least(last, new_origin)
    new_end = new_origin - run_length + 1 + geometry.min_bytes
    added_bytes = _slice_bytes(
        "left", new_origin - first, origin - first
    ), _slice_bytes("right", F.lit(0), new_end - core_end)
    subruns = runs.withColumn("back", F.explode(shifts)).withColumns(
        {
            "extension": F.xxhash64("extension", shift, *added_bytes),
            "left": _slice_bytes("left", new_first - first, new_origin - first),
            "right": _slice_bytes(
                "right", new_end - core_end, new_last + geometry.min_bytes - core_end
            ),
            "first": new_first,
            "last": new_last,
            "origin": new_origin,
            "core_end": new_end,
        }
    )
    flank_hash = F.xxhash64(origin - first, "left", "right")
    return subruns.withColumns({"flank_hash": flank_hash, "copies": F.lit(1)}).drop(
        "back"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per text."""
    window_spec = Window.partitionBy(*_TEXT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_new", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_new").over(window_spec))
        .groupBy(*_TEXT_KEYS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_TEXT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _slice_bytes(column: str, start: Column, end: Column) -> Column:
    return F.substr(column, start + 1, end - start)

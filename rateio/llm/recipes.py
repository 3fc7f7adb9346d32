"""Production settings shared by the queries and the corpus pipeline."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.llm import mixing, packing, quality, tokenizing
from rateio.llm.pii.tagger import Tagger, fit_tagger
from rateio.llm.pii.weak_labels import generate_weak_labels
from rateio.llm.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE_NAME = "word_bpe_49k.json"


def train_pii_tagger(docs: DataFrame) -> Tagger:
    """Train a PII tagger on weakly labelled examples generated from a sample of `docs`."""
    return fit_tagger(generate_weak_labels(docs))


def fit_quality_model(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit log-likelihood ratios for `docs`. Trusted documents are high quality and not flagged toxic in `labels`."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_log_ratios(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute how many times each document appears in the training mix."""
    sizes = mixing.measure_documents(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sizes,
        mixing.allocate_targets(
            sizes, weights, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
        ),
    )


def tokenize_and_pack(
    docs: DataFrame, *, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces and pack them into training sequences.

    Each piece has a sequence ID, an offset and a checksum of its token IDs. Set `with_ids` to include the token IDs.
    """
    capacity = packing.Capacity()
    tokenizer_path = tokenizing.resolve_tokenizer_path(
        TOKENIZER_FILE_NAME, tokenizer_dir
    )
    pieces = tokenizing.tokenize_pieces(
        docs, tokenizer_path, piece_tokens=capacity.longest_piece, by_word=True
    )
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] if with_ids else []
    packed_df = packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).select(
            *metadata_cols, *token_cols
        ),
        capacity,
    )
    return packed_df.select(*metadata_cols, "sequence_id", "offset", *token_cols)

"""A GRU language model that trains on a full corpus and scores documents without truncation.

Each text is tokenized into lowercase words plus an end token. Training token counts are exact. The
most frequent words form the network's vocabulary. All others map to the symbol ``RARE`` and split
its probability in proportion to their smoothed counts, so the model is a distribution over all
words.

Training runs for one epoch. Each document's hash determines its round, its shard and its position
in the shard, and only its encoded symbols are shuffled. In each round, every shard updates the
current weights by truncated backpropagation, and Spark averages the results. Each shard therefore
sees a mix of all sources, and the model is independent of the corpus's row order and file layout.

The word counts grow with the corpus, so they stay in a DataFrame. A bounded number of the most
frequent are sent with the scoring tasks and the rest are joined, which keeps hot keys out of the
join.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.batches import (
    Ragged,
    batched_udf,
    coalesce_arrays,
    concat_ranges,
    slices,
    make_struct_array,
)
from gridsentry.llm.gru import END, Network
from gridsentry.llm.training import Adam
from gridsentry.llm.words import lowercase_word_hashes
from gridsentry.sources.files import materialize_to_scratch

RARE = END + 1
_FIRST_WORD_ID = RARE + 1
_LANES = range(8, 513)
_UPDATES_PER_BATCH = 128
# Bytes of text packed into one set of lanes: enough to fill them even with a very long document.
_BATCH_BYTES = 16 << 20
# Number of symbols a task trains on at a time.
_BLOCK_SYMBOLS = 1 << 22
# Rounds of up to this many tokens use one shard. Above that, both shard size and shard count grow.
_MIN_SHARD_SIZE = 1 << 16
_MAX_SHARD_SIZE = 1 << 26
# Weights are summed in fixed point at this resolution, so the result is independent of row order.
_WEIGHT_UNIT = 2.0**-48
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, network double, log_counts double, n_rare long, rare_log_counts double,"
    " unlisted array<long>"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters.

    ``vocabulary`` is the number of words the network models directly. ``listed_words`` is the
    number of word counts in the lookup table sent to each task.
    """

    vocabulary: int = 4096
    listed_words: int = 1 << 18
    units: int = 16
    classes: int = 32
    window: int = 16
    rounds: int = 3
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest integer dtype that can represent every symbol ID."""
        return np.min_scalar_type(self.vocabulary + _FIRST_WORD_ID)


@dataclass(frozen=True)
class Predictor:
    """The model state sent to tasks: the network and a lookup table of the top word counts."""

    network: Network
    words: pd.Index
    counts: np.ndarray
    settings: LanguageModelConfig

    def ranks(self, texts: pa.Array) -> Iterator[tuple[Ragged, np.ndarray]]:
        """Yield each chunk's word hashes and frequency ranks (-1 if not in the lookup table)."""
        for (chunk,) in slices(texts):
            hashes = lowercase_word_hashes(chunk)
            words = Ragged(hashes.values.view(np.int64), hashes.offsets)
            yield words, self.words.get_indexer(words.values)

    def symbols(self, words: Ragged, ranks: np.ndarray) -> np.ndarray:
        """Map words to symbol IDs, appending ``END`` to each text."""
        in_vocab = (ranks >= 0) & (ranks < self.settings.vocabulary)
        symbols = np.where(in_vocab, ranks + _FIRST_WORD_ID, RARE).astype(np.int32)
        return np.insert(symbols, words.offsets[1:], END)

    def log_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return each sequence's natural log probability, starting from a zero hidden state."""
        lanes, starts = _pack_sequences(sequences.sizes)
        n_lanes = lanes.max() + 1
        n_steps = (starts + sequences.sizes).max()
        positions = concat_ranges(starts + lanes * n_steps, sequences.sizes)
        packed = np.full(n_lanes * n_steps, END, np.int32)
        packed[positions] = sequences.values
        packed = np.vstack(
            [np.full(n_lanes, END, np.int32), packed.reshape(n_lanes, n_steps).T]
        )
        log_probs = np.empty((n_lanes, n_steps), np.float32)
        state = self.network.blank_state(n_lanes)
        window = self.settings.window * (_LANES[-1] // n_lanes)
        for i in range(0, n_steps, window):
            log_probs.T[i : i + window], state = self.network.predict(
                packed[i : i + window + 1], state
            )
        return np.add.reduceat(
            log_probs.ravel()[positions], sequences.offsets[:-1], dtype=np.float64
        )

    def partial_scores(self, texts: pa.Array) -> pa.Array:
        """Compute each text's log10 score terms, excluding the counts of ``unlisted`` words."""
        symbols, chunks = [], []
        log_counts = np.append(np.log10(self.counts + 1), 0)
        for words, ranks in self.ranks(texts):
            symbols.append(self.symbols(words, ranks))
            is_rare = (ranks < 0) | (ranks >= self.settings.vocabulary)
            word_log_counts = log_counts[ranks]
            doc_indices = words.owners
            sums = make_struct_array(
                n_tokens=words.sizes + 1,
                log_counts=np.bincount(doc_indices, word_log_counts, len(words)).astype(
                    float
                ),
                n_rare=words.count(is_rare),
                rare_log_counts=np.bincount(
                    doc_indices, word_log_counts * is_rare, len(words)
                ).astype(float),
                unlisted=words.where(ranks < 0).to_lists(),
            )
            chunks.append(sums)
        sums = pa.concat_arrays(chunks)
        fields = dict(zip(sums.type.names, sums.flatten()))
        n_tokens = fields.pop("n_tokens").to_numpy()
        log_probs = self.log_likelihoods(
            Ragged.of_sizes(np.concatenate(symbols), n_tokens)
        )
        return make_struct_array(
            n_tokens=n_tokens, network=log_probs / math.log(10), **fields
        )

    def encoded(self, texts: pa.Array) -> pa.Array:
        """Encode each text as symbol IDs packed into a binary value."""
        dtype, chunks = self.settings.symbol_type, []
        for words, ranks in self.ranks(texts):
            packed = self.symbols(words, ranks).astype(dtype).view(np.uint8)
            chunks.append(
                Ragged.of_sizes(packed, (words.sizes + 1) * dtype.itemsize).to_binary()
            )
        return pa.concat_arrays(chunks).cast(pa.binary())

    def improved(
        self, batches: Iterator[pa.RecordBatch], learning_rate: float
    ) -> Iterator[pa.RecordBatch]:
        """Train on a shard's ``symbols`` and yield the updated weights with its token count."""
        network = self.network.with_flat(self.network.flat())
        optimizer = Adam(network.weights)
        window = self.settings.window
        n_tokens = 0
        for block in _iter_symbol_blocks(batches, self.settings.symbol_type):
            n_lanes = np.clip(
                len(block) // (window * _UPDATES_PER_BATCH), _LANES[0], _LANES[-1]
            )
            n_steps = -(-len(block) // n_lanes)
            # Each lane starts where the previous one ends, and the last wraps around.
            packed = np.empty((n_steps + 1, n_lanes), np.int32)
            state = network.blank_state(n_lanes)
            packed[0] = block.take(n_steps * np.arange(n_lanes) - 1, mode="wrap")
            packed[1:] = np.resize(block, (n_lanes, n_steps)).T
            for i in range(0, n_steps, window):
                grads, state = network.gradients(packed[i : i + window + 1], state)
                optimizer.step(grads, learning_rate * math.sqrt(n_lanes / _LANES[-1]))
            n_tokens += len(block)
        if n_tokens:
            weights = network.flat()
            token_counts = np.full(len(weights), n_tokens)
            yield pa.record_batch(
                {
                    "at": np.arange(len(weights)),
                    "weight": weights,
                    "tokens": token_counts,
                }
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the predictor, the full word ``counts`` table and the corpus totals."""

    predictor: Predictor
    counts: DataFrame
    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.words + self.documents

    @property
    def rare_mass(self) -> int:
        """The total add-one smoothed count of rare words, plus one shared by all unseen words."""
        vocab_counts = self.predictor.counts[: self.predictor.settings.vocabulary]
        return self.words + self.distinct_words + 1 - int((vocab_counts + 1).sum())

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each document, replacing ``text`` with the score columns.

        ``score`` is the log10 probability of the full, untruncated text. ``base_score`` is the same
        under a unigram model with add-one smoothing, including one entry for unseen tokens.
        ``n_tokens`` is the token count and ``n_known`` counts those seen in training. These four
        overwrite existing columns of the same names; other columns are passed through, including
        nulls and duplicates. A null or empty text is scored as a single end token, and an empty
        input produces an empty result.
        """
        predictor = self.predictor

        @F.arrow_udf(_PARTIAL_SCORES_SCHEMA)
        def compute_partial_scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(predictor.partial_scores, coalesce_arrays(texts, _BATCH_BYTES))

        partial_df = materialize_to_scratch(
            docs_df.select(
                F.monotonically_increasing_id().alias("row"),
                F.struct("*").withField("text", F.lit("")).alias("given"),
                compute_partial_scores("text").alias("partial"),
            ).select("row", "given", "partial.*")
        )
        unlisted_df = (
            partial_df.select("row", F.explode("unlisted").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        unlisted_log_counts = F.coalesce("logs", F.lit(0.0))
        n_matched = F.coalesce("found", F.lit(0))
        n_tokens = F.col("n_tokens")
        end_seen = int(self.documents > 0)
        total_mass = self.tokens + self.distinct_words + end_seen + 1
        total_log_counts = (
            F.col("log_counts") + unlisted_log_counts + math.log10(self.documents + 1)
        )
        rare_log_prob = (
            F.col("rare_log_counts")
            + unlisted_log_counts
            - F.col("n_rare") * math.log10(self.rare_mass)
        )
        scored = (
            F.col("given")
            .withField("n_tokens", n_tokens)
            .withField(
                "n_known", n_tokens - 1 + end_seen - F.size("unlisted") + n_matched
            )
            .withField(
                "base_score", total_log_counts - n_tokens * math.log10(total_mass)
            )
            .withField("score", F.col("network") + rare_log_prob)
        )
        partial_df = partial_df.join(unlisted_df, "row", "left")
        return partial_df.select(scored.alias("scored")).select("scored.*").drop("text")


def fit_language_model(
    docs_df: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Fit the word counts and the network on every token in ``docs_df`` (``doc_id``, ``text``).

    ``doc_id`` may be null or duplicated; it is only used to spread identical texts across shards.
    Null texts are treated as empty, rows are not deduplicated, and other columns are ignored. On
    empty input, the model assigns the same probability to the end token and to any word.
    """
    texts_df = docs_df.select("text")
    counts_df = texts_df.mapInArrow(_word_counts, "word long, count long")
    counts_df = materialize_to_scratch(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_docs, n_words, n_distinct_words = counts_df.selectExpr(
        "nvl(sum(count) FILTER (WHERE word IS NULL), 0)",
        "nvl(sum(count) FILTER (WHERE word IS NOT NULL), 0)",
        "count(word)",
    ).first()
    word_counts_df = counts_df.where("word IS NOT NULL")
    top_k = max(config.listed_words, config.vocabulary)
    top_words = _top_k_by_count(word_counts_df, top_k).toArrow()
    top_counts = top_words["count"].to_numpy()
    vocab_counts = top_counts[: config.vocabulary] + 1
    smoothed = np.concatenate(
        [
            [n_docs + 1, n_words + n_distinct_words + 1 - vocab_counts.sum()],
            vocab_counts,
        ]
    )
    network = Network.of_counts(smoothed, config.units, config.classes, config.seed)
    predictor = Predictor(
        network, pd.Index(top_words["word"].to_numpy()), top_counts, config
    )
    hashed_df = docs_df.select(F.xxhash64("doc_id", "text").alias("ticket"), "text")
    for round_index in range(config.rounds if n_docs else 0):
        round_df = hashed_df.where(
            F.pmod("ticket", F.lit(config.rounds)) == round_index
        )
        learning_rate = config.learning_rate * (1 - round_index / config.rounds)
        predictor = _train_round(
            predictor, round_df, (n_words + n_docs) / config.rounds, learning_rate
        )
    return LanguageModel(predictor, word_counts_df, n_docs, n_words, n_distinct_words)


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return coalesce_arrays((batch["text"] for batch in batches), _BATCH_BYTES)


def _iter_symbol_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield all ``symbols`` in order, in blocks that are independent of input batch boundaries."""
    buffer = bytearray()
    block_bytes = _BLOCK_SYMBOLS * dtype.itemsize
    for batch in batches:
        buffer += Ragged.of_texts(batch["symbols"]).values.data
        while len(buffer) >= block_bytes:
            yield np.frombuffer(buffer[:block_bytes], dtype)
            del buffer[:block_bytes]
    if buffer:
        yield np.frombuffer(buffer, dtype)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch word counts, plus the document count in a row with a null ``word``."""
    for texts in _iter_text_batches(batches):
        words = np.concatenate(
            [lowercase_word_hashes(chunk).values for (chunk,) in slices(texts)]
        )
        words, counts = np.unique(words.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "count": [len(texts)]})


def _top_k_by_count(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending count.

    Filter by a count threshold first; otherwise every task would send its own top ``k`` rows.
    """
    histogram_df = counts_df.groupBy(F.floor(F.log2("count"))).count()
    n_selected, min_bucket = 0, 0
    for bucket, n_words in sorted(histogram_df.collect(), reverse=True):
        if n_selected < k:
            n_selected = n_selected + n_words
            min_bucket = bucket
    frequent_df = counts_df.where(F.floor(F.log2("count")) >= min_bucket)
    return frequent_df.orderBy(F.desc("count"), "word").limit(k)


def _train_round(
    predictor: Predictor, texts_df: DataFrame, n_tokens: float, learning_rate: float
) -> Predictor:
    """Train on about ``n_tokens`` tokens and average the shard models, weighted by token count."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return predictor.improved(batches, learning_rate)

    n_shards = math.ceil(
        max(math.sqrt(n_tokens / _MIN_SHARD_SIZE), n_tokens / _MAX_SHARD_SIZE)
    )
    scale = n_tokens * _WEIGHT_UNIT
    weighted = (F.col("weight").cast("double") * F.col("tokens") / scale).cast("long")
    mean_weights = (
        texts_df.select(
            "ticket", batched_udf(predictor.encoded, "binary")("text").alias("symbols")
        )
        .repartitionById(n_shards, F.pmod(F.hash("ticket"), F.lit(n_shards)))
        .sortWithinPartitions("ticket")
        .mapInArrow(train_shard, "at long, weight float, tokens long")
        .groupBy("at")
        .agg((F.sum(weighted) * scale / F.sum("tokens")).alias("weight"))
        .toArrow()
    )
    if not len(mean_weights):
        return predictor
    network = predictor.network.with_flat(
        mean_weights.sort_by("at")["weight"].to_numpy()
    )
    return replace(predictor, network=network)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a lane and a start step, keeping lane lengths roughly balanced."""
    n_lanes = min(-(-lengths.sum() // lengths.max()), _LANES[-1])
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    lanes, starts = np.empty((2, len(lengths)), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        starts[i], lanes[i] = start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(lengths[i]), lane))
    return lanes, starts

"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Each table adds a customer to the parent restaurant shared by all contexts, whose base distribution is uniform. Seating
arrangements are sampled by blocked Gibbs sweeps (see `seating`), and token probabilities are averaged over samples.

The model is never pruned or loaded into a single process. It is partitioned into groups of bounded size, whose number
grows with the input:

* a block stores a batch of documents, dictionary-encoded against its local vocabulary,
* a word shard stores the counts and parent seating arrangement for a subset of words,
* a pair shard stores a subset of (context, word) pairs and their table counts. Pairs are hash-partitioned on both
  words, so the restaurant of a frequent context is spread across all shards.

Blocks pre-aggregate their tokens before the shuffle. A pair seen once always has one table, so sweeps skip it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from stridelake.llm import arrays, parcels
from stridelake.llm.corpus import select_texts
from stridelake.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    filter_by_kind,
    build_message,
    exchange_messages,
    route_to_senders,
    scatter,
)
from stridelake.llm.seating import sample_restaurant_rate, sample_table_counts
from stridelake.llm.tasks import Columns, rebatch_by_bytes, map_partitions
from stridelake.llm.workspace import Workspace, workspace
from stridelake.sources.scratch import materialize
from stridelake.sources.tables import create_small_table

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_BLOCKS_PER_WORD_SHARD = 4


@dataclass(frozen=True)
class SamplingConfig:
    """Hyperparameters and Gibbs sampling settings for training the model.

    After `burn_in` sweeps, the next `samples` sweeps are retained. If `discount` is None, it is estimated per level
    from the number of n-grams seen exactly once and twice. Each group corresponds to about `block_bytes` of text.
    """

    burn_in: int = 3
    samples: int = 3
    concentration: float = 10.0
    discount: float | None = None
    seed: int = 0
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if (
            self.burn_in < 0
            or min(self.samples, self.concentration, self.block_bytes) <= 0
        ):
            raise ValueError(
                "samples, concentration and block_bytes must be positive, and burn_in not negative"
            )
        if self.discount is not None and not 0 < self.discount < 1:
            raise ValueError("discount must lie between 0 and 1")


class _ShardLayout(NamedTuple):
    word_shards: int
    pair_shards: int


class _ModelParams(NamedTuple):
    """Model parameters that are constant across sweeps."""

    layout: _ShardLayout
    sampling: SamplingConfig
    n_tokens: int
    n_words: int
    discount: float
    parent_discount: float

    def random(self, *step: int) -> np.random.Generator:
        """Return a random generator seeded for `step`, so task retries are deterministic."""
        return np.random.default_rng([self.sampling.seed, *step])


class _ParentTotals(NamedTuple):
    """The parent restaurant's totals after a sweep."""

    customers: float
    tables: float
    weight: float


def _split_into_blocks(
    layout: _ShardLayout, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for index, texts in enumerate(rebatch_by_bytes(batches, block_bytes)):
        block_id = TaskContext.get().partitionId() << 32 | index
        words, n_words = arrays.split_words(pc.ascii_lower(texts["text"]))
        codes, vocabulary = arrays.factorize(words)
        # The empty string is never a word, so it serves as the end token and as the context of a text's first token.
        codes = np.insert(codes, np.cumsum(n_words), len(vocabulary))
        vocabulary = pa.concat_arrays([vocabulary, pa.array([""], vocabulary.type)])
        is_train = texts["train"].to_numpy()
        counts = np.bincount(
            codes[np.repeat(is_train, n_words + 1)], minlength=len(vocabulary)
        )
        shards = arrays.hash_strings(vocabulary) % layout.word_shards
        order = np.lexsort([-counts, shards])
        word_bytes, offsets = arrays.flatten_bytes(vocabulary.take(order))
        shards = shards[order]
        shard_starts = np.flatnonzero(arrays.mark_run_starts(shards))
        n_bytes = np.diff(offsets[shard_starts], append=len(word_bytes))
        messages = [
            build_message(
                "documents",
                block_id,
                block_id,
                doc_id=texts["doc_id"].to_numpy(),
                train=is_train,
                n_tokens=n_words + 1,
            ),
            build_message(
                "tokens",
                block_id,
                block_id,
                word=np.argsort(order).astype(np.int32)[codes],
            ),
            scatter(
                "words", block_id, shards, length=np.diff(offsets), count=counts[order]
            ),
            parcels.slice_into_messages(
                "letters", block_id, shards[shard_starts], n_bytes, letter=word_bytes
            ),
        ]
        yield parcels.messages_to_columns(messages)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.int64)


def _assign_word_ids(layout: _ShardLayout, inbox: Inbox) -> Iterator[pa.Table]:
    """Aggregate a shard's word counts and assign each word an id that encodes its shard and its index within it."""
    word_bytes = inbox.column("letters", "letter", np.uint8)
    lengths = inbox.column("words", "length")
    codes, vocabulary = arrays.factorize(
        arrays.binary_array(word_bytes, arrays.lengths_to_offsets(lengths))
    )
    counts = _sum_by_group(codes, inbox.column("words", "count"), len(vocabulary))
    word_counts = pa.table({"count": counts, "word": vocabulary})
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    yield build_message("vocabulary", inbox.number, inbox.number, count=counts[order])
    yield inbox.reply(
        "words", "ids", id=np.argsort(order)[codes] * layout.word_shards + inbox.number
    )
    yield parcels.build_partial_sums(
        inbox.number,
        counts.sum(),
        (counts > 0).sum(),
        (counts == 1).sum(),
        (counts == 2).sum(),
    )


def _factorize_pairs(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct pair, ordered by (context, word), and the pair code of every input row."""
    if max(contexts.max(), words.max()) >> 31:
        contexts, words = (
            np.unique(ids, return_inverse=True)[1] for ids in (contexts, words)
        )
    keys = contexts.astype(np.int64) << 32 | words
    order = np.argsort(keys)
    is_run_start = arrays.mark_run_starts(keys[order])
    pair_codes = np.empty(len(keys), np.int32)
    pair_codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order[is_run_start], pair_codes


class _Block:
    """A block's documents and its distinct pairs, which are sorted by pair shard."""

    def __init__(self, layout: _ShardLayout, inbox: Inbox):
        self.lengths = inbox.column("documents", "n_tokens")
        self.train = inbox.column("documents", "train", bool)
        self.tokens = inbox.column("tokens", "word", np.int32)
        self.ids = inbox.column("ids", "id")
        prev_tokens = np.roll(self.tokens, 1)
        rows, pair_codes = _factorize_pairs(prev_tokens, self.tokens)
        word_hashes = (arrays.mix64(self.ids) >> 34).astype(np.uint32)
        shards = (
            3 * word_hashes[prev_tokens[rows]] ^ word_hashes[self.tokens[rows]]
        ) % layout.pair_shards
        order = np.argsort(
            shards.astype(np.min_scalar_type(layout.pair_shards)), kind="stable"
        )
        self.shards, self.contexts, self.words = (
            shards[order],
            prev_tokens[rows[order]],
            self.tokens[rows[order]],
        )
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order), dtype=np.int32)
        self.pair_of_token = inverse_order[pair_codes]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, arrays.lengths_to_offsets(self.lengths)[:-1])


def _count_pairs(layout: _ShardLayout, inbox: Inbox) -> Iterator[pa.Table]:
    block = _Block(layout, inbox)
    counts = np.bincount(
        block.pair_of_token[np.repeat(block.train, block.lengths)],
        minlength=len(block.words),
    )
    pairs = {
        "context": block.ids[block.contexts],
        "word": block.ids[block.words],
        "count": counts,
    }
    yield scatter("pairs", inbox.number, block.shards, **pairs)


def _merge_pairs(layout: _ShardLayout, inbox: Inbox) -> Iterator[pa.Table]:
    """Aggregate a shard's pair counts and initialize the tables of repeated pairs (dishes) to a power of the count."""
    contexts = inbox.column("pairs", "context")
    words = inbox.column("pairs", "word")
    rows, pair_codes = _factorize_pairs(contexts, words)
    counts = _sum_by_group(pair_codes, inbox.column("pairs", "count"), len(rows))
    is_repeated = counts > 1
    # Indices 0 and 1 are reserved for all pairs with a count of 0 and 1 respectively; repeated pairs start at 2.
    yield inbox.reply(
        "pairs",
        "places",
        place=np.where(is_repeated, np.cumsum(is_repeated) + 1, counts)[pair_codes],
    )
    yield parcels.build_partial_sums(
        inbox.number, (counts == 1).sum(), (counts == 2).sum()
    )

    word_ids, codes = np.unique(
        np.stack([contexts[rows[is_repeated]], words[rows[is_repeated]]]),
        return_inverse=True,
    )
    order = np.argsort(word_ids % layout.word_shards, kind="stable")
    dishes = _Dishes(
        word_ids[order], *np.argsort(order)[codes.reshape(2, -1)], counts[is_repeated]
    )
    yield build_message("named", inbox.number, inbox.number, id=dishes.ids)
    yield build_message(
        "dishes",
        inbox.number,
        inbox.number,
        context=dishes.contexts,
        word=dishes.words,
        count=dishes.counts,
    )
    yield dishes.report(
        layout, inbox.number, np.ceil(dishes.counts**0.8).astype(np.int64)
    )


class _Dishes(NamedTuple):
    """A pair shard's repeated pairs. `contexts` and `words` are indices into `ids`, which is sorted by word shard."""

    ids: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def report(self, layout: _ShardLayout, sender: int, tables: np.ndarray) -> pa.Table:
        """Build word shard messages counting the customers that joined an existing table, by context and by word."""
        n_joined = self.counts - tables
        by_context, by_word = (
            _sum_by_group(keys, n_joined, len(self.ids))
            for keys in (self.contexts, self.words)
        )
        shards = self.ids % layout.word_shards
        word_indices = self.ids // layout.word_shards
        return scatter(
            "joined",
            sender,
            shards,
            place=word_indices,
            after=by_context,
            as_word=by_word,
        )


def _reseat_parent(
    model: _ModelParams, sweep: int, openness: float, inbox: Inbox
) -> Iterator[pa.Table]:
    """Resample a word shard's parent table counts, and draw the rates and weights for resampling the contexts."""
    rng = model.random(sweep, 0, inbox.number)
    counts = inbox.column("vocabulary", "count")
    word_indices = inbox.column("joined", "place")
    # Every token has exactly one successor, so a word's restaurant has as many customers as the word has occurrences.
    context_tables = counts - _sum_by_group(
        word_indices, inbox.column("joined", "after"), len(counts)
    )
    customers = counts - _sum_by_group(
        word_indices, inbox.column("joined", "as_word"), len(counts)
    )
    tables = sample_table_counts(
        customers,
        np.full(len(counts), openness / (model.n_words + 1)),
        model.parent_discount,
        rng,
    )
    weights = rng.gamma(customers - model.parent_discount * tables)
    # A shard's words are sorted by descending count, so filtering to those seen in training preserves their indices.
    context_rates = sample_restaurant_rate(
        context_tables[counts > 0], model.discount, model.sampling.concentration, rng
    )
    yield build_message(
        "parent_seating",
        sweep,
        inbox.number,
        own_tables=context_tables,
        customers=customers,
        tables=tables,
    )
    yield parcels.build_partial_sums(
        inbox.number, customers.sum(), tables.sum(), weights.sum()
    )
    draws = {
        "openness": context_rates[word_indices].astype(np.float32),
        "weight": weights[word_indices].astype(np.float32),
    }
    yield inbox.reply("joined", "drawn", **draws)


def _reseat_contexts(
    model: _ModelParams, sweep: int, parent: _ParentTotals, inbox: Inbox
) -> Iterator[pa.Table]:
    """Resample the table counts of a pair shard's repeated pairs, given a draw of the parent distribution."""
    columns = [inbox.column("dishes", name) for name in ("context", "word", "count")]
    dishes = _Dishes(inbox.column("named", "id"), *columns)
    base_mass = model.sampling.concentration + model.parent_discount * parent.tables
    parent_probs = (
        inbox.column("drawn", "weight", float) + base_mass / (model.n_words + 1)
    ) / (parent.weight + base_mass)
    rates = (
        inbox.column("drawn", "openness", float)[dishes.contexts]
        * parent_probs[dishes.words]
    )
    tables = sample_table_counts(
        dishes.counts, rates, model.discount, model.random(sweep, 1, inbox.number)
    )
    yield build_message("seating", sweep, inbox.number, tables=tables)
    yield dishes.report(model.layout, inbox.number, tables)


class _Sample(NamedTuple):
    """The messages emitted by the pair shards and word shards in one sweep."""

    contexts: DataFrame
    words: DataFrame
    parent: _ParentTotals


def _sample_seatings(
    work: Workspace, model: _ModelParams, vocabulary: DataFrame, pairs: DataFrame
) -> list[_Sample]:
    def sample_parent(sweep: int, contexts: DataFrame, tables: float) -> _Sample:
        parent_rate = sample_restaurant_rate(
            tables,
            model.parent_discount,
            model.sampling.concentration,
            model.random(sweep, 2),
        )
        resample = partial(_reseat_parent, model, sweep, parent_rate)
        words = work.table(
            exchange_messages(
                [vocabulary, filter_by_kind(contexts, "joined")], resample
            ),
            "kind",
        )
        return _Sample(
            contexts, words, _ParentTotals(*parcels.collect_totals(words, 3))
        )

    latest, samples = sample_parent(0, pairs, model.n_words), []
    for sweep in range(1, model.sampling.burn_in + model.sampling.samples + 1):
        resample = partial(_reseat_contexts, model, sweep, latest.parent)
        inputs = [
            filter_by_kind(pairs, "named", "dishes"),
            filter_by_kind(latest.words, "drawn"),
        ]
        contexts = work.table(exchange_messages(inputs, resample), "kind")
        if not samples:
            work.release(
                *[
                    table
                    for table in (latest.contexts, latest.words)
                    if table is not pairs
                ]
            )
        latest = sample_parent(sweep, contexts, latest.parent.tables)
        if sweep > model.sampling.burn_in:
            samples.append(latest)
    return samples


def _lookup_words(model: _ModelParams, inbox: Inbox) -> Iterator[pa.Table]:
    word_indices = inbox.column("ids", "id") // model.layout.word_shards
    counts = inbox.column("vocabulary", "count")
    count_dtype = np.min_scalar_type(counts.max())
    columns = {"count": counts.astype(count_dtype)[word_indices]}
    for name in ("own_tables", "customers", "tables"):
        for sample, values in enumerate(
            inbox.column("parent_seating", name, count_dtype).reshape(-1, len(counts))
        ):
            columns[f"{name}_{sample}"] = values[word_indices]
    yield inbox.reply("ids", "word_answers", **columns)


def _lookup_pairs(model: _ModelParams, inbox: Inbox) -> Iterator[pa.Table]:
    pair_indices = inbox.column("places", "place")
    counts = inbox.column("dishes", "count")
    n_joined = (
        counts
        - inbox.column("seating", "tables").reshape(model.sampling.samples, len(counts))
    ).sum(axis=0)
    counts = np.append([0, 1], counts)
    n_joined = np.append([0, 0], n_joined)
    yield inbox.reply(
        "places",
        "pair_answers",
        count=counts[pair_indices],
        joined=n_joined[pair_indices],
    )


def _score_block(
    model: _ModelParams, parents: list[_ParentTotals], inbox: Inbox
) -> Columns:
    block = _Block(model.layout, inbox)
    concentration = model.sampling.concentration
    counts = inbox.column("word_answers", "count")
    pair_counts = inbox.column("pair_answers", "count", float)
    mean_tables = pair_counts - inbox.column("pair_answers", "joined", float) / len(
        parents
    )
    weights = pair_counts - model.discount * mean_tables
    for sample, parent in enumerate(parents):
        context_tables, customers, tables = (
            inbox.column("word_answers", f"{name}_{sample}")
            for name in ("own_tables", "customers", "tables")
        )
        base_mass_per_word = (concentration + model.parent_discount * parent.tables) / (
            model.n_words + 1
        )
        parent_probs = (
            customers - model.parent_discount * tables + base_mass_per_word
        ) / (concentration + parent.customers)
        backoff_weights = (concentration + model.discount * context_tables) / len(
            parents
        )
        weights += backoff_weights[block.contexts] * parent_probs[block.words]
    log_probs = np.log10(weights / (concentration + counts)[block.contexts])
    baseline = np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
    return {
        "doc_id": inbox.column("documents", "doc_id"),
        "held_out": ~block.train,
        "n_tokens": block.lengths,
        "n_known": block.per_document((counts > 0)[block.tokens].astype(np.int32)),
        "train_tokens": np.full(len(block.lengths), model.n_tokens),
        "base_score": block.per_document(baseline[block.tokens]),
        "score": block.per_document(log_probs[block.pair_of_token]),
    }


def _estimate_discount(n_singletons: float, n_doubletons: float) -> float:
    """Estimate the discount following Ney, Essen and Kneser (1994), smoothed to stay between 0 and 1."""
    return (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)


def score_documents(
    docs: DataFrame, train: Column, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Train the model on the documents where `train` is true, then score every document.

    Tokens are the ASCII-lowercased words followed by one end token. Out-of-vocabulary words share one symbol. Returns
    one row per document: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score`
    (the log10 probability of the text), `perplexity`, and `base_score`, a unigram baseline with add-0.5 smoothing.
    Scores are deterministic for the same documents and `sampling`, regardless of partitioning.

    A null or empty text has only the end token, and a null `train` is treated as false. With no training data, every
    token is out of vocabulary and all scores are 0. See `corpus` for null ids, duplicate ids and extra columns.
    """
    spark = docs.sparkSession
    with workspace(spark) as work:
        texts = select_texts(docs, coalesce(train, lit(False)).alias("train"))
        n_blocks = math.ceil(
            (texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0)
            / sampling.block_bytes
        )
        scores = (
            _fit_and_score(work, texts, n_blocks, sampling)
            if n_blocks
            else create_small_table(spark, [], _SCORES_SCHEMA)
        )
        return materialize(scores).withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def _fit_and_score(
    work: Workspace, texts: DataFrame, n_blocks: int, sampling: SamplingConfig
) -> DataFrame:
    layout = _ShardLayout(math.ceil(n_blocks / _BLOCKS_PER_WORD_SHARD), n_blocks)
    block_messages = work.table(
        map_partitions(
            texts,
            partial(_split_into_blocks, layout, sampling.block_bytes),
            MESSAGE_SCHEMA,
        ),
        "kind",
    )
    words = work.table(
        exchange_messages(
            [filter_by_kind(block_messages, "words", "letters")],
            partial(_assign_word_ids, layout),
        ),
        "kind",
    )
    blocks = [
        filter_by_kind(block_messages, "documents", "tokens"),
        filter_by_kind(words, "ids"),
    ]
    vocabulary = filter_by_kind(words, "vocabulary")
    pairs = work.table(
        exchange_messages(
            [exchange_messages(blocks, partial(_count_pairs, layout))],
            partial(_merge_pairs, layout),
        ),
        "kind",
    )

    n_tokens, n_words, *rare_word_counts = parcels.collect_totals(words, 4)
    discounts = [
        sampling.discount or _estimate_discount(*rare_counts)
        for rare_counts in (parcels.collect_totals(pairs, 2), rare_word_counts)
    ]
    model = _ModelParams(layout, sampling, int(n_tokens), int(n_words), *discounts)
    samples = _sample_seatings(work, model, vocabulary, pairs)

    # Release each half of the model as soon as its lookups are materialized, before the tokens are shuffled again.
    lookup_inputs = [
        vocabulary,
        route_to_senders(filter_by_kind(words, "ids")),
        *[filter_by_kind(sample.words, "parent_seating") for sample in samples],
    ]
    word_stats = work.table(
        exchange_messages(lookup_inputs, partial(_lookup_words, model))
    )
    work.release(*[sample.words for sample in samples])
    lookup_inputs = [
        filter_by_kind(pairs, "dishes"),
        route_to_senders(filter_by_kind(pairs, "places")),
    ]
    lookup_inputs += [filter_by_kind(sample.contexts, "seating") for sample in samples]
    pair_stats = work.table(
        exchange_messages(lookup_inputs, partial(_lookup_pairs, model))
    )
    work.release(pairs, *[sample.contexts for sample in samples])
    score = partial(_score_block, model, [sample.parent for sample in samples])
    return parcels.map_inboxes([*blocks, word_stats, pair_stats], score, _SCORES_SCHEMA)

"""Text scoring with a Kneser-Ney trigram model stored as Elias-Fano tries in shared storage.

Words are hashed into a million classes, ranked by descending frequency. The tries predict the next class, and each
word gets its exact relative frequency within its class. No word or n-gram is pruned, so the model grows with the
corpus. Shards cover equal numbers of training tokens; a frequent word's contexts span as many shards as needed.

Training pre-aggregates counts in each task, then sums them by hash-partitioning the n-grams within their word's shard
range, so frequent words and contexts cannot cause skew. Only then is each context shuffled to its shard. Scoring
routes the n-grams to the shards, so each task memory-maps only a few shards. All records are shuffled through a
``PartitionRouter``, which keeps packets large regardless of the shard count.

A null or empty text is a single end token. Texts are never truncated. Every row is trained on and scored
independently, including duplicate rows and rows with a null id. An empty corpus gives an empty vocabulary, and
scoring an empty input returns no rows. Other columns are ignored. Shard size, fan-out and partitioning affect scores
only through floating-point rounding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import sizes_to_offsets, mix_hashes, find_run_offsets
from lotline.llm.elias_fano import EliasFano
from lotline.llm.joins import join_on_doc_id
from lotline.llm.ngram_trie import SYMBOL_BITS, SYMBOL_MASK, NgramTrie
from lotline.llm.packets import PACKET_SCHEMA, decode_packet
from lotline.llm.routes import (
    FAN_OUT,
    PartitionRouter,
    by_key,
    map_partition_records,
    summed_by_key,
)
from lotline.llm.shared_files import memory_map_arrays, write_arrays
from lotline.llm.texts import (
    count_buckets,
    hash_words,
    select_id_and_text,
    split_batches,
)
from lotline.operators.skew import join_large, join_lookup
from lotline.session import materialize_as_table, resolve_output_dir
from lotline.sources.folders import qualify_path, matching_paths

DISCOUNT = 0.9
SHARD_TOKENS = 600_000
SHARDS_PER_TASK = 16

_MAX_WORD_CLASSES = (1 << SYMBOL_BITS - 1) - 2
_BLOCK_BYTES = 5 << 20
_SHARDS_PER_FOLDER = 1_000
# A word key packs the word's class, this flag bit (never set in a trigram key), and the low bits of the word's hash.
_WORD_FLAG = 1 << 2 * SYMBOL_BITS - 1
_SUM_COLUMNS = ("n_tokens", "n_known", "log_counts", "score")
_SUMS_PER_PARTITION = 500_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token classes, token hashes and token counts per text. Class 0 starts a text and ends the previous one."""
    hashes, offsets = hash_words(texts)
    classes = 1 + (hashes // _WORD_FLAG).astype(np.int32) % (_MAX_WORD_CLASSES - 1)
    return (
        np.insert(classes, offsets[:-1], 0),
        np.insert(hashes.view(np.int64), offsets[:-1], 0),
        np.diff(offsets) + 1,
    )


def _trigrams_to_bigrams(trigrams: np.ndarray) -> np.ndarray:
    return trigrams >> 2 * SYMBOL_BITS << SYMBOL_BITS | trigrams & SYMBOL_MASK


def _words(trigrams: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return trigrams >> 2 * SYMBOL_BITS << 2 * SYMBOL_BITS | _WORD_FLAG | fingerprints


def _group_rows_by_value(
    values: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its ``rows``, preserving row order. Intended for a narrow range of values."""
    rows = rows[
        np.argsort(
            (values[rows] - values.min()).astype(np.min_scalar_type(np.ptp(values))),
            kind="stable",
        )
    ]
    return (
        (int(values[group[0]]), group)
        for group in np.split(rows, find_run_offsets(values[rows])[1:-1])
    )


class _Shard(NamedTuple):
    """Contents of a shard file: word keys, cumulative word counts, and the trie for one n-gram order."""

    words: EliasFano
    totals: EliasFano
    trie: NgramTrie


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in ``folder``, a full URI. Only the class table, a fixed 12 MB, is memory-mapped by every task."""

    folder: str

    def __reduce__(self) -> tuple:
        return type(self), (self.folder,)

    @cached_property
    def _classes(self) -> list[np.ndarray]:
        """The class-to-symbol map, the token offset of each symbol, and the shard size. Unseen classes rank last."""
        return memory_map_arrays(f"{self.folder}/classes")

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self._classes[1][-2])

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return int(memory_map_arrays(f"{self.folder}/vocabulary")[0][0])

    @property
    def shards(self) -> int:
        """The number of shards."""
        return self.tokens // int(self._classes[2][0]) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trigram centered on each token, each token's fingerprint, and the token count per text."""
        classes, hashes, sizes = _tokens(texts)
        middle = self._classes[0][classes].astype(np.int64)
        previous = np.where(classes == 0, middle, np.roll(middle, 1))
        return (
            (middle << SYMBOL_BITS | previous) << SYMBOL_BITS | np.roll(middle, -1),
            hashes & _WORD_FLAG - 1,
            sizes,
        )

    def _mass(self, symbols: np.ndarray) -> np.ndarray:
        return self._classes[1][symbols + 1] - self._classes[1][symbols]

    @property
    def widest_stretch(self) -> int:
        """The maximum number of shards that the most frequent symbol can span."""
        return int(self._mass(1)) // int(self._classes[2][0]) + 2

    def _within_stretch(
        self, symbols: np.ndarray, hashes: np.ndarray | int
    ) -> np.ndarray:
        """Map each hash to a shard within its symbol's shard range. Hash 0 maps to the first shard of the range."""
        _, token_offsets, (shard_tokens,) = self._classes
        positions = token_offsets[symbols] + (
            hashes * 2.0**-64 * self._mass(symbols)
        ).astype(np.int64)
        return np.minimum(positions, self.tokens) // shard_tokens

    def shard_of(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Return each key's shard. A symbol's bigrams and words go to its first shard, trigrams to any in its range."""
        hashes = (
            mix_hashes((keys >> SYMBOL_BITS).view(np.uint64)) * (keys & _WORD_FLAG == 0)
            if order == 3
            else 0
        )
        return self._within_stretch(keys >> SYMBOL_BITS * (order - 1), hashes)

    def tally_of(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Return the partition that sums each key's counts: near its shard, but spread by the hash of the full key."""
        return self._within_stretch(
            keys >> SYMBOL_BITS * (order - 1), mix_hashes(keys.view(np.uint64))
        )

    def file_of(self, shard: int, order: int) -> str:
        """Return the file path for one n-gram order of a shard. The trigram file also stores the words."""
        return (
            f"{self.folder}/shards/{shard // _SHARDS_PER_FOLDER}/{order}grams-{shard}"
        )

    @cached_property
    def _open(self):
        @lru_cache(4 * SHARDS_PER_TASK)
        def open_shard(shard: int, order: int) -> _Shard:
            words, totals, *trie_arrays = memory_map_arrays(self.file_of(shard, order))
            return _Shard(
                EliasFano(words), EliasFano(totals), NgramTrie.from_arrays(trie_arrays)
            )

        return open_shard

    def _word_counts(self, shard: int, keys: np.ndarray) -> np.ndarray:
        words, totals, _ = self._open(shard, 3)
        run_offsets = find_run_offsets(keys)
        index, is_known = words.successor(keys[run_offsets[:-1]])
        return np.repeat(totals[index + is_known] - totals[index], np.diff(run_offsets))

    def look_up(
        self, trigrams: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's training count, and its in-class probability times the probability of the next class."""
        bigrams = _trigrams_to_bigrams(trigrams)
        counts = np.empty(len(trigrams), np.int64)
        next_probs = self._mass(trigrams & SYMBOL_MASK) / self._classes[1][-1]
        for shard, rows in _group_rows_by_value(
            self.shard_of(bigrams, 2), np.argsort(bigrams, kind="stable")
        ):
            next_probs[rows] = self._open(shard, 2).trie.interpolate(
                bigrams[rows], next_probs[rows]
            )
            counts[rows] = self._word_counts(
                shard, _words(trigrams[rows], fingerprints[rows])
            )
        for shard, rows in _group_rows_by_value(
            self.shard_of(trigrams, 3), np.arange(len(trigrams))
        ):
            next_probs[rows] = self._open(shard, 3).trie.interpolate(
                trigrams[rows], next_probs[rows]
            )
        # Out-of-vocabulary words get a count of 0.5, so that gibberish is less likely than the rarest known word.
        return counts, next_probs * np.maximum(counts, 0.5) / (
            self._mass(trigrams >> 2 * SYMBOL_BITS) + 0.5
        )


def _write_word_classes(docs: DataFrame, folder: str, shard_tokens: int) -> None:
    """Write the class table, ranked by descending count.

    Unseen classes share one symbol, which is as likely as all singleton classes combined.
    """
    counts = count_buckets(docs, lambda texts: _tokens(texts)[0], _MAX_WORD_CLASSES)
    seen = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    symbols = np.full(_MAX_WORD_CLASSES, len(seen) + 1, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    token_offsets = sizes_to_offsets(
        np.concatenate([[0], counts[seen], [np.count_nonzero(counts == 1) + 1]])
    )
    write_arrays(
        f"{folder}/classes", [symbols, token_offsets, np.array([shard_tokens])]
    )


def _make_count_route(
    model: LanguageModel, order: int, fan_out: int
) -> PartitionRouter:
    """Build the router for n-gram counts.

    Trigrams come from texts and can go to any partition, while bigrams come from their own symbol's shard range.
    """
    partition_span = model.shards if order == 3 else 2 * model.widest_stretch
    return PartitionRouter(
        partial(model.tally_of, order=order), partition_span, 2, summed_by_key, fan_out
    )


def _write_ngram_order(
    partial_counts: DataFrame,
    model: LanguageModel,
    order: int,
    discount: float,
    fan_out: int,
) -> DataFrame:
    """Sum the counts and write each shard's trie. Return the ``words`` count per shard and the lower-order counts."""
    shard_router = PartitionRouter(
        partial(model.shard_of, order=order),
        2 * model.widest_stretch,
        2,
        summed_by_key,
        fan_out,
    )

    def write_shard(packets: pa.Table) -> pa.Table:
        keys, counts = summed_by_key(
            np.hstack(
                [decode_packet(packet.as_py(), 2) for packet in packets["packet"]]
            )
        )
        is_word = keys & _WORD_FLAG != 0
        lexicon = [
            EliasFano.of(values).words
            for values in (keys[is_word], sizes_to_offsets(counts[is_word]))
        ]
        keys, counts = keys[~is_word], counts[~is_word]
        trie = NgramTrie.of(keys, counts, order, discount)
        write_arrays(
            model.file_of(packets["part"][0].as_py(), order), lexicon + trie.arrays()
        )
        # Kneser-Ney continuation counts: a bigram counts once for each distinct preceding word.
        bigrams = np.unique(
            _trigrams_to_bigrams(keys) if order == 3 else keys[:0], return_counts=True
        )
        bigram_packets = pa.table(_make_count_route(model, 2, fan_out).send(*bigrams))
        return pa.concat_tables(
            [bigram_packets, pa.table({"words": [is_word.sum()]})],
            promote_options="default",
        )

    routed_counts = _make_count_route(model, order, fan_out).relay(partial_counts)
    totals = map_partition_records(
        routed_counts, 2, lambda records: shard_router.send(*summed_by_key(records))
    )
    all_shards = partial_counts.sparkSession.range(model.shards).select(
        F.col("id").alias("part"), F.lit(b"")
    )
    shard_packets = shard_router.relay(totals).union(all_shards)
    return materialize_as_table(
        shard_packets.groupBy("part").applyInArrow(
            write_shard, f"{PACKET_SCHEMA}, words bigint"
        )
    )


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train on all of ``docs`` and save the model to a new ``folder``, by default inside the shared folder."""
    spark = docs.sparkSession
    if folder and matching_paths(spark, f"{folder}/*"):
        raise FileExistsError(
            f"{folder} is not empty. Name another folder for the model."
        )
    model = LanguageModel(
        qualify_path(spark, resolve_output_dir(spark, folder, "language-model"))
    )
    _write_word_classes(docs, model.folder, shard_tokens)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = _make_count_route(model, 3, fan_out)
        for batch in split_batches(batches, _BLOCK_BYTES):
            trigrams, fingerprints, _ = model.encode(batch["text"])
            yield router.send(
                *np.unique(
                    np.append(trigrams, _words(trigrams, fingerprints)),
                    return_counts=True,
                )
            )

    trigram_output = _write_ngram_order(
        select_id_and_text(docs).mapInArrow(count_ngrams, PACKET_SCHEMA),
        model,
        3,
        discount,
        fan_out,
    )
    _write_ngram_order(
        trigram_output.where(F.col("words").isNull()).drop("words"),
        model,
        2,
        discount,
        fan_out,
    )
    write_arrays(
        f"{model.folder}/vocabulary",
        [np.array([trigram_output.agg(F.sum("words")).first()[0]])],
    )
    return model


def _compute_partial_sums(
    model: LanguageModel, queries: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted text ids in ``queries`` and their partial ``_SUM_COLUMNS``, bit-cast from float64 to int64.

    The more queries a shard receives at once, the more lookups they share.
    """
    trigrams, fingerprints, ids = by_key(queries)
    counts, probabilities = model.look_up(trigrams, fingerprints)
    encoded_ids = pa.array(ids).dictionary_encode()
    terms = (None, counts > 0, np.log10(counts + 1), np.log10(probabilities))
    text_indices = encoded_ids.indices.to_numpy()
    ids = encoded_ids.dictionary.to_numpy()
    order = np.argsort(ids)
    return [
        ids[order],
        *(
            np.bincount(text_indices, term).astype(np.float64)[order].view(np.int64)
            for term in terms
        ),
    ]


def _sums_to_record_batch(answers: np.ndarray) -> pa.RecordBatch:
    ids, *sums = summed_by_key(answers, np.float64)
    return pa.record_batch(
        [ids, *(column.view(np.float64) for column in sums)], ["text_id", *_SUM_COLUMNS]
    )


def _with_text_ids(docs: DataFrame) -> DataFrame:
    """Add a ``text_id`` shared only by duplicate rows. Reuse ``doc_id`` where possible, since it compresses best."""
    duplicate_ids = materialize_as_table(
        docs.groupBy("doc_id").count().where(F.col("count") > 1)
    )
    text_id = F.coalesce(
        F.when(F.col("count").isNull(), F.col("doc_id")), F.xxhash64("doc_id", "text")
    )
    return join_on_doc_id(docs, duplicate_ids, "left").select(
        "doc_id", "text", text_id.alias("text_id")
    )


def _aggregate_sums_by_text(
    texts: DataFrame,
    model: LanguageModel,
    shards_per_task: int,
    num_partitions: int,
    fan_out: int,
) -> DataFrame:
    """Route each token to its shard, then sum ``_SUM_COLUMNS`` by ``text_id`` across ``num_partitions`` partitions."""
    num_shard_groups = -(-model.shards // shards_per_task)
    sum_floats = partial(summed_by_key, dtype=np.float64)
    shard_router = PartitionRouter(
        lambda trigrams: model.shard_of(trigrams, 3) // shards_per_task,
        num_shard_groups,
        3,
        by_key,
        fan_out,
    )
    text_router = PartitionRouter(
        lambda ids: mix_hashes(ids.view(np.uint64)) % num_partitions,
        num_partitions,
        1 + len(_SUM_COLUMNS),
        sum_floats,
        fan_out,
    )

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            trigrams, fingerprints, sizes = model.encode(batch["text"])
            ids = np.repeat(batch["text_id"].to_numpy(), sizes)
            order = np.argsort(trigrams)
            yield shard_router.send(trigrams[order], fingerprints[order], ids[order])

    queries = shard_router.relay(texts.mapInArrow(build_queries, PACKET_SCHEMA))
    partial_sums = map_partition_records(
        queries,
        shard_router.columns,
        lambda records: text_router.send(*_compute_partial_sums(model, records)),
    )
    schema = ", ".join(["text_id bigint", *(f"{name} double" for name in _SUM_COLUMNS)])
    sums = map_partition_records(
        text_router.relay(partial_sums),
        text_router.columns,
        _sums_to_record_batch,
        schema,
    )
    return sums.groupBy("text_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    shards_per_task: int = SHARDS_PER_TASK,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability under the model, and ``base_score`` is the log10 probability under a unigram
    baseline with add-one smoothing.
    """
    docs = _with_text_ids(select_id_and_text(docs))
    # A text gets at most one partial sum per shard group, and no more partial sums than it has tokens.
    max_partial_sums = F.least(
        F.lit(model.shards // shards_per_task + 1), F.octet_length("text") / 2 + 2
    )
    doc_keys = materialize_as_table(
        docs.select("doc_id", "text_id", max_partial_sums.alias("most_sums"))
    )
    num_partitions = (
        int(doc_keys.agg(F.sum("most_sums")).first()[0] or 0) // _SUMS_PER_PARTITION + 1
    )
    sums = _aggregate_sums_by_text(
        docs.drop("doc_id"), model, shards_per_task, num_partitions, fan_out
    )

    row_counts = doc_keys.groupBy("text_id").agg(F.count("*").alias("repeats"))
    sums = join_large(sums, row_counts, ["text_id"]).withColumns(
        {name: F.col(name) / F.col("repeats") for name in _SUM_COLUMNS}
    )
    n_tokens = F.col("n_tokens")
    smoothed_total = F.lit(model.tokens + model.vocabulary + 1)
    return join_lookup(doc_keys, sums, ["text_id"]).select(
        "doc_id",
        *(F.col(name).cast("bigint") for name in ("n_tokens", "n_known")),
        (F.col("log_counts") - n_tokens * F.log10(smoothed_total)).alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / n_tokens).alias("perplexity"),
    )

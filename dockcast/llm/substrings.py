"""Remove repeated passages using a count-min sketch prefilter followed by an exact verification pass.

A fixed-size sketch would saturate on a large corpus and filter nothing. This one is sharded, with a shard count that
scales with the corpus, and is never collected in one place. Documents are partitioned into blocks of a few megabytes:

1. Each block sketches its windows and sends every shard its partial sketch in sparse form.
2. Each shard merges the partial sketches into dense counters and flags each block's possibly duplicated entries.
3. Only those candidate windows are grouped, by a 128-bit SHA-256 digest of their words. Counters can only
   overestimate, so there are no false negatives.
4. Each block receives its confirmed duplicate windows and removes their words.

A block emits a window at most twice, however often it occurs there, so frequent passages do not create hot shards.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from dockcast.llm.frames import pack_passthrough_columns, named
from dockcast.llm.tasks import to_record_batch, stored, text_bytes
from dockcast.llm.text import Words
from dockcast.session import get_task_count

_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"
_DIGEST_DTYPE = np.dtype("S16")
_WINDOW_INDEX_DTYPE = np.dtype("<u4")
# Bytes of text assigned to a shard per sketch column, which gives a load factor of about 25%.
_TEXT_BYTES_PER_COLUMN = 1.5
# Per-row overhead in bytes, excluding the text.
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class CountMinConfig:
    """Dimensions of one sketch shard: ``depth`` rows of ``2 ** width_bits`` counters. Affects performance only."""

    depth: int = 3
    width_bits: int = 23

    def estimates(self, entries: np.ndarray) -> np.ndarray:
        """Sketch the 32-bit entries and return the count-min frequency estimate of each, capped at 255."""
        min_counts = np.full(len(entries), 255, np.uint8)
        for row in range(self.depth):
            multiplier = np.uint64(pow(HASH_MULTIPLIER, row + 1, 2**64))
            columns = (
                (entries * multiplier) >> np.uint64(64 - self.width_bits)
            ).astype(np.uint32)
            used_columns, counts = np.unique(columns, return_counts=True)
            counters = np.zeros(2**self.width_bits, np.uint8)
            counters[used_columns] = np.minimum(counts, 255)
            np.minimum(min_counts, counters[columns], out=min_counts)
        return min_counts


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    sketch: CountMinConfig = CountMinConfig(),
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and duplicates are detected on the input only.
    The surrounding text keeps its whitespace. Adds the columns ``n_words`` (input word count), ``n_removed`` and
    ``removed_spans`` (word offsets).

    Null, empty and short texts are returned unchanged. Duplicate rows count as repeats of each other, and ids may be
    null or duplicated. Other columns are passed through unless an output column has the same name. Empty input gives
    empty output. A text longer than ``block_bytes`` is not split, so its block exceeds the target size.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    keyed_df = docs.select(
        xxhash64("doc_id", "text").alias("block"),
        pack_passthrough_columns(docs, "text", *added_schema.names),
        col("text").isNull().alias("is_null"),
        text_bytes(),
    )
    row_size = length("text") + _BYTES_PER_ROW
    key_sizes_df = keyed_df.groupBy("block").agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("one")
    )
    n_bytes, max_duplicate_bytes = key_sizes_df.selectExpr(
        "nvl(sum(total), 1)", "nvl(max(total - one), 0)"
    ).first()
    if max_duplicate_bytes > block_bytes:
        # Rows with the same id and text would skew one block. Rekey by row id, and materialize to keep the ids stable.
        keyed_df = stored(
            keyed_df.withColumn("block", xxhash64(monotonically_increasing_id()))
        )
    n_blocks = max(ceil(n_bytes / block_bytes), get_task_count(docs.sparkSession))
    n_shards = ceil(n_bytes / (_TEXT_BYTES_PER_COLUMN * 2**sketch.width_bits))
    blocks_df = keyed_df.withColumn("block", pmod("block", lit(n_blocks)))
    result_schema = StructType(
        blocks_df.drop("block").schema.fields + added_schema.fields
    )
    steps = _DedupSteps(window, sketch, n_shards, to_arrow_schema(result_schema))

    # All three passes reuse the same shuffle of the texts.
    def cogroup_with_blocks(
        responses_df: DataFrame, step: Callable, schema: StructType | str
    ) -> DataFrame:
        return (
            blocks_df.groupBy("block")
            .cogroup(responses_df.groupBy("to_block"))
            .applyInArrow(step, schema)
        )

    partial_sketches_df = blocks_df.groupBy("block").applyInArrow(
        lambda rows: steps.sketch_block(rows),
        "shard bigint, from_block bigint, entries binary",
    )
    estimates_df = partial_sketches_df.groupBy("shard").applyInArrow(
        lambda rows: steps.merge_sketches(rows),
        "to_block bigint, shard bigint, n_entries bigint, flags binary",
    )
    candidates_df = cogroup_with_blocks(
        estimates_df,
        lambda rows, responses: steps.digest_candidates(rows, responses),
        "shard bigint, from_block bigint, digests binary, windows binary",
    )
    duplicates_df = candidates_df.groupBy("shard").applyInArrow(
        _find_cross_block_duplicates, "to_block bigint, windows binary"
    )
    deduplicated_df = cogroup_with_blocks(
        duplicates_df,
        lambda rows, responses: steps.cut_block(rows, responses),
        result_schema,
    )
    text = when(~col("is_null"), col("text").cast("string")).alias("text")
    columns = [*docs.drop(*added_schema.names).columns, *added_schema.names]
    return deduplicated_df.select("carried.*", text, *added_schema.names).select(
        *map(named, columns)
    )


class _Block:
    """The words and windows of a block. Rows are sorted by text so that indices are consistent across passes."""

    def __init__(self, rows: pa.Table, window: int):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by("text").combine_chunks().to_batches()[0]
        self.words = Words(self.rows["text"].cast(pa.large_binary()))
        self.window = window
        self.starts = concat_ranges(
            self.words.bounds[:-1],
            np.maximum(np.diff(self.words.bounds) - window + 1, 0),
        )

    def sketch_keys(self, n_shards: int) -> np.ndarray:
        """Return a rolling-hash key per window: the shard in the high 32 bits and the sketch entry in the low 32."""
        vocab, word_ids = self.words.vocabulary()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        powers, inverses = (
            np.cumprod(
                np.full(len(word_ids), pow(HASH_MULTIPLIER, sign, 2**64), np.uint64)
            )
            for sign in (1, -1)
        )
        prefix_sums = np.cumulative_sum(hashes[word_ids] * powers, include_initial=True)
        window_hashes = (
            prefix_sums[self.starts + self.window] - prefix_sums[self.starts]
        ) * inverses[self.starts]
        mixed = (window_hashes ^ (window_hashes >> 32)) * np.uint64(HASH_MULTIPLIER)
        return ((mixed >> 32) % n_shards << 32) | (mixed & 0xFFFFFFFF)

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the digests of the windows starting at the given word indices, with whitespace normalized."""
        data = self.words.data
        keep_mask = data != ord(" ")
        keep_mask[self.words.ends] = True
        normalized = data[keep_mask].tobytes()
        offsets = sizes_to_offsets(self.words.ends - self.words.starts + 1)
        spans = zip(
            memoryview(offsets[starts]), memoryview(offsets[starts + self.window])
        )
        return np.fromiter(
            (hashlib.sha256(normalized[start:stop]).digest() for start, stop in spans),
            _DIGEST_DTYPE,
        )

    def covered_runs(
        self, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the windows at ``starts`` into maximal spans, and return their rows, first words and exclusive ends."""
        starts = np.sort(starts).astype(np.int64)
        row_indices = np.searchsorted(self.words.bounds, starts, "right") - 1
        is_span_start = run_start_mask(row_indices)
        is_span_start[1:] |= np.diff(starts) > self.window
        return (
            row_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self.window,
        )


@dataclass(frozen=True)
class _DedupSteps:
    """The per-block and per-shard ``applyInArrow`` steps of the deduplication pipeline."""

    window: int
    sketch: CountMinConfig
    n_shards: int
    result_schema: pa.Schema

    def sketch_block(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows, self.window)
        keys = _keep_first_two_copies(np.sort(block.sketch_keys(self.n_shards)))
        return _build_shard_messages(
            block.number, keys >> 32, entries=keys.astype(np.uint32)
        )

    def merge_sketches(self, partial_sketches: pa.Table) -> pa.Table:
        entries, offsets = _unpack_payloads(partial_sketches["entries"], np.uint32)
        sizes = np.diff(offsets)
        byte_offsets = sizes_to_offsets((sizes + 7) // 8)
        flags = np.zeros(8 * byte_offsets[-1], bool)
        flags[concat_ranges(8 * byte_offsets[:-1], sizes)] = (
            self.sketch.estimates(entries) >= 2
        )
        packed_flags = to_binary_array(np.packbits(flags), byte_offsets).cast(
            pa.binary()
        )
        return pa.table(
            {
                "to_block": partial_sketches["from_block"],
                "shard": partial_sketches["shard"],
                "n_entries": sizes,
                "flags": packed_flags,
            }
        )

    def digest_candidates(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        block = _Block(rows, self.window)
        estimates = estimates.sort_by("shard")
        flags, offsets = _unpack_payloads(estimates["flags"], np.uint8)
        is_candidate = np.unpackbits(flags).view(bool)[
            concat_ranges(8 * offsets[:-1], estimates["n_entries"].to_numpy())
        ]
        order = np.argsort(keys := block.sketch_keys(self.n_shards))
        keys = keys[order]
        starts = block.starts[
            np.sort(
                order[is_candidate[np.searchsorted(_keep_first_two_copies(keys), keys)]]
            )
        ]

        digests = block.digests(starts)
        is_first, is_duplicate = _flag_duplicates(digests)
        distinct_indices = np.flatnonzero(is_first)
        shards = digests[distinct_indices].view(np.uint64)[1::2] % self.n_shards
        distinct_indices = distinct_indices[np.argsort(shards, kind="stable")]
        windows = starts.astype(_WINDOW_INDEX_DTYPE)
        candidates = _build_shard_messages(
            block.number,
            np.sort(shards),
            digests=digests[distinct_indices],
            windows=windows[distinct_indices],
        )
        # Duplicates within the block are already confirmed, so they pass through a shard without a digest.
        passthrough_shards = np.full(is_duplicate.sum(), block.number % self.n_shards)
        confirmed = _build_shard_messages(
            block.number, passthrough_shards, windows=windows[is_duplicate]
        )
        return pa.concat_tables([candidates, confirmed], promote_options="default")

    def cut_block(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _Block(rows, self.window)
        words = block.words
        span_rows, span_starts, span_ends = block.covered_runs(
            _unpack_payloads(duplicates["windows"], _WINDOW_INDEX_DTYPE)[0]
        )
        # Remove each span with its trailing whitespace. At the end of a text, remove its leading whitespace too.
        at_text_end = span_ends == words.bounds[span_rows + 1]
        prev_word_ends = np.where(
            span_starts > words.bounds[span_rows],
            words.ends[span_starts - 1],
            words.text_starts[span_rows],
        )
        # Word byte offsets include one separator after each text, so subtract the row index.
        byte_starts = (
            np.where(at_text_end, prev_word_ends, words.starts[span_starts]) - span_rows
        )
        byte_ends = (
            np.where(
                at_text_end,
                words.text_starts[span_rows + 1] - 1,
                words.starts.take(span_ends, mode="clip"),
            )
            - span_rows
        )

        data, text_offsets = flatten_bytes(block.rows["text"])
        edges = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        span_offsets = np.searchsorted(span_rows, np.arange(len(text_offsets)))
        texts = to_binary_array(
            data[keep_mask],
            text_offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        spans = pa.StructArray.from_arrays(
            [
                span_starts - words.bounds[span_rows],
                span_ends - words.bounds[span_rows],
            ],
            ["start", "stop"],
        )
        n_removed = np.diff(sizes_to_offsets(span_ends - span_starts)[span_offsets])
        columns = [
            texts,
            np.diff(words.bounds),
            n_removed,
            pa.LargeListArray.from_arrays(span_offsets, spans),
        ]
        return pa.table(
            to_record_batch(
                [block.rows["carried"], block.rows["is_null"], *columns],
                self.result_schema,
            )
        )


def _find_cross_block_duplicates(messages: pa.Table) -> pa.Table:
    """Return each block's candidate windows whose digest also occurs in another block, plus those already confirmed."""
    is_confirmed = pc.is_null(messages["digests"])
    candidates = messages.filter(pc.invert(is_confirmed))
    windows, offsets = _unpack_payloads(candidates["windows"], _WINDOW_INDEX_DTYPE)
    _, is_duplicate = _flag_duplicates(
        _unpack_payloads(candidates["digests"], _DIGEST_DTYPE)[0]
    )
    message_indices, sizes = np.unique(
        offsets_to_group_ids(offsets)[is_duplicate], return_counts=True
    )
    cross_block = [
        candidates["from_block"].take(message_indices),
        to_binary_array(windows[is_duplicate], sizes_to_offsets(sizes)).cast(
            pa.binary()
        ),
    ]
    within_block = (
        messages.filter(is_confirmed).select(["from_block", "windows"]).columns
    )
    return pa.concat_tables(
        pa.table(columns, ["to_block", "windows"])
        for columns in (cross_block, within_block)
    )


def _flag_duplicates(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each digest, and all digests that occur more than once."""
    group_ids = (
        to_binary_array(digests, np.arange(len(digests) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return (
        run_start_mask(np.maximum.accumulate(group_ids)),
        np.bincount(group_ids)[group_ids] > 1,
    )


def _keep_first_two_copies(sorted_keys: np.ndarray) -> np.ndarray:
    """Keep at most two copies of each sorted key, which is enough to detect a duplicate."""
    return np.concatenate(
        [sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]]]
    )


def _build_shard_messages(
    block_id: int, shards: np.ndarray, **payloads: np.ndarray
) -> pa.Table:
    """Build one row per shard, with its slice of every payload as bytes. ``shards`` must be sorted."""
    shard_starts = np.flatnonzero(run_start_mask(shards))
    offsets = np.append(shard_starts, len(shards))
    columns = {
        name: to_binary_array(values, offsets).cast(pa.binary())
        for name, values in payloads.items()
    }
    return pa.table(
        {
            "shard": shards[shard_starts].astype(np.int64),
            "from_block": np.full(len(shard_starts), block_id),
            **columns,
        }
    )


def _unpack_payloads(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(payloads.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize

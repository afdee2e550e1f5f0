"""Pack examples into training sequences under three simultaneous limits.

Each sequence has a limit on tokens, segments and loss tokens (those that contribute to the loss).
The last of these bounds the memory for logits and balances the weight of batches. This is vector
bin packing. Sequences are filled with the dot-product heuristic (Panigrahy et al., 2011): among the
segments that fit, pick the one whose demand vector best aligns with the remaining capacity.

Each partition is packed locally from a bounded pool, so no tokens are shuffled and at most one
sequence per partition is underfilled because the input ran out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.frames import text_or_empty, use_small_batches
from cohortlens.llm.tokens import broadcast_encoder

_SEQUENCE_BITS = 36
_SEGMENT_SCHEMA = (
    "start long, length long, doc_tokens long, loss_tokens long, sequence_id long, offset long, "
    "ids binary, loss_mask binary"
)

Example = tuple[object, np.ndarray, "np.ndarray | None"]


class Segment(NamedTuple):
    doc_id: object
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray
    loss_mask: np.ndarray | None

    def split(self, max_tokens: int, max_loss_tokens: int) -> tuple[Segment, Segment]:
        """Return the longest prefix within the limits, and the remainder. Either may be empty."""
        if self.loss_mask is None:
            length = loss_tokens = min(len(self.ids), max_tokens, max_loss_tokens)
            masks = None, None
        else:
            cumulative_loss_tokens = np.cumsum(self.loss_mask[:max_tokens])
            length = int(
                np.searchsorted(cumulative_loss_tokens, max_loss_tokens, "right")
            )
            masks = self.loss_mask[:length].copy(), self.loss_mask[length:]
            loss_tokens = int(masks[0].sum())
        remainder = self._replace(
            start=self.start + length, loss_tokens=self.loss_tokens - loss_tokens
        )
        return (
            self._replace(
                loss_tokens=loss_tokens,
                ids=self.ids[:length].copy(),
                loss_mask=masks[0],
            ),
            remainder._replace(ids=self.ids[length:], loss_mask=masks[1]),
        )


@dataclass(frozen=True)
class SequencePacker:
    """Packs examples into sequences limited by `max_tokens`, `max_segments` and `max_loss_tokens`.

    An example is split if it exceeds a limit on its own. If `max_padding` is set, an example is
    also split when nothing fits and the sequence would need more padding tokens than that. This
    suits documents but not chats.

    The result has one row per segment: `doc_id`, `start`, `length`, `doc_tokens`, `loss_tokens`,
    `sequence_id`, `offset`, `ids` (little-endian unsigned 32-bit) and `loss_mask` (one byte per
    token; null means all are loss tokens). Sequence ids are unique but not consecutive. They depend
    on the partitioning, so materialise the result before shuffling or reusing it.

    Each input row is one example, even if its `doc_id` is null or duplicated. Ties between segments
    are broken by pool order. Other columns are ignored, and empty input gives an empty result.
    """

    max_tokens: int = 2048
    max_segments: int = 64
    max_loss_tokens: int = 2048
    pool_size: int = 2048
    max_padding: int | None = None

    def __post_init__(self):
        if (
            min(
                self.max_tokens, self.max_segments, self.max_loss_tokens, self.pool_size
            )
            < 1
        ):
            raise ValueError("Every limit must be positive")

    def pack_examples(self, examples_df: DataFrame) -> DataFrame:
        """Pack rows of `doc_id` and the arrays `ids` and `loss_mask`, such as tokenised chats.

        Null or empty `ids` produce no segment, and a null token id is treated as 0. A token
        contributes to the loss unless its mask entry is `false`.
        """
        ids = coalesce(col("ids").cast("array<long>"), array().cast("array<long>"))
        mask = col("loss_mask").cast("array<boolean>")
        normalised_df = examples_df.select(
            "doc_id",
            transform(ids, lambda token_id: coalesce(token_id, lit(0))).alias("ids"),
            transform(ids, lambda _, i: coalesce(get(mask, i), lit(True))).alias(
                "mask"
            ),
        )

        def read_examples(batch: pa.RecordBatch) -> Iterator[Example]:
            for doc_id, ids, mask in zip(*batch.columns):
                yield doc_id.as_py(), np.array(ids.values, np.uint32), np.array(
                    mask.values, bool
                )

        return self._pack(normalised_df, read_examples)

    def pack_documents(
        self, documents_df: DataFrame, tokenizer_file: str, eos_id: int
    ) -> DataFrame:
        """Tokenise each `text` in full, append `eos_id`, and pack it with loss on every token.

        Null text is treated as empty and produces only the EOS token. Executors do not need access
        to the tokenizer file.
        """
        encode = broadcast_encoder(documents_df.sparkSession, tokenizer_file)
        eos = np.array([eos_id], np.uint32)

        def read_examples(batch: pa.RecordBatch) -> Iterator[Example]:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                yield doc_id, np.concatenate([ids, eos]), None

        return self._pack(
            documents_df.select("doc_id", text_or_empty().alias("text")), read_examples
        )

    def pack_chats(
        self, segments_df: DataFrame, tokenizer_file: str, max_turns: int = 1024
    ) -> DataFrame:
        """Tokenise the segments from a `ChatTemplate` and pack them, masked by their loss flags.

        Each conversation is one example, identified by `conv_id` and `first_turn` instead of
        `doc_id`. A conversation longer than `max_turns` (far more than fits in a sequence) is split
        into multiple examples, so that no task has to hold all of it in memory.
        """
        encode = broadcast_encoder(segments_df.sparkSession, tokenizer_file)
        position = col("position")
        example_key = struct(
            "conv_id", (position - (position - 1) % max_turns).alias("first_turn")
        )
        sorted_parts = sort_array(
            collect_list(struct(position, "part", "text", "loss"))
        )
        chats_df = segments_df.groupBy(example_key.alias("doc_id")).agg(
            sorted_parts.alias("of")
        )

        def read_examples(batch: pa.RecordBatch) -> Iterator[Example]:
            encoded = encode(batch["text"].flatten())
            for doc_id, loss_flags in zip(
                batch["doc_id"].to_pylist(), batch["loss"].to_pylist()
            ):
                parts = list(islice(encoded, len(loss_flags)))
                yield doc_id, np.concatenate(parts), np.repeat(
                    loss_flags, [len(ids) for ids in parts]
                )

        packed_df = self._pack(
            chats_df.select("doc_id", "of.text", "of.loss"), read_examples
        )
        return packed_df.select("doc_id.*", *packed_df.columns[1:])

    def sequences(self, segments: Iterable[Segment]) -> Iterator[list[Segment]]:
        """Yield packed sequences one at a time, refilling the pool as segments are consumed."""
        limits = np.array(
            [self.max_tokens, self.max_segments, self.max_loss_tokens], float
        )
        segments = iter(segments)
        pool = [None] * self.pool_size
        demands = np.full((3, self.pool_size), limits[:, None] + 1)

        def set_slot(slot: int, segment: Segment | None) -> None:
            pool[slot] = segment
            demands[:, slot] = (
                (len(segment.ids), 1, segment.loss_tokens) if segment else limits + 1
            )

        for slot in range(self.pool_size):
            set_slot(slot, next(segments, None))
        while True:
            capacity, sequence = limits.copy(), []
            while (
                capacity[0]
                and (fits := (demands <= capacity[:, None]).all(axis=0)).any()
            ):
                slot = np.argmax((capacity / limits**2) @ demands * fits)
                sequence.append(pool[slot])
                capacity -= demands[:, slot]
                set_slot(slot, next(segments, None))
            if not sequence:
                return
            # Split the shortest segment: its remainder is the most likely to fit a later gap whole.
            exceeds_max_padding = (
                self.max_padding is not None and capacity[0] > self.max_padding
            )
            if (
                exceeds_max_padding
                and capacity[1]
                and (shortest := pool[slot := np.argmin(demands[0])])
            ):
                prefix, remainder = shortest.split(int(capacity[0]), int(capacity[2]))
                if len(prefix.ids):
                    sequence.append(prefix)
                    set_slot(slot, remainder)
            yield sequence

    def _cut(self, examples: Iterable[Example]) -> Iterator[Segment]:
        """Split each example into the longest segments that fit an empty sequence."""
        for doc_id, ids, mask in examples:
            loss_tokens = len(ids) if mask is None else int(mask.sum())
            remainder = Segment(doc_id, 0, len(ids), loss_tokens, ids, mask)
            while len(remainder.ids):
                segment, remainder = remainder.split(
                    self.max_tokens, self.max_loss_tokens
                )
                yield segment

    def _pack(
        self,
        df: DataFrame,
        read_examples: Callable[[pa.RecordBatch], Iterable[Example]],
    ) -> DataFrame:
        use_small_batches(df.sparkSession)
        schema = StructType(
            [df.schema["doc_id"], *StructType.fromDDL(_SEGMENT_SCHEMA).fields]
        )
        arrow_schema = to_arrow_schema(schema)

        def iter_packed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            segments = self._cut(
                example for batch in batches for example in read_examples(batch)
            )
            first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
            for sequence_id, sequence in enumerate(self.sequences(segments), first_id):
                offset = 0
                for doc_id, start, doc_tokens, loss_tokens, ids, mask in sequence:
                    payload = ids.astype("<u4").tobytes(), (
                        None if mask is None else mask.tobytes()
                    )
                    token_counts = len(ids), doc_tokens, loss_tokens
                    yield doc_id, start, *token_counts, sequence_id, offset, *payload
                    offset += len(ids)

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = iter_packed_rows(batches)
            while chunk := list(islice(rows, 256)):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )

        return df.mapInArrow(pack_partition, schema)

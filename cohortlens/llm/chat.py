"""Format conversations for instruction tuning using a declarative template.

A template defines a finite-state machine over roles and the format of each role's turn. The state
after a turn is that turn's role, so each turn is validated against the adjacent turn only, and even
a heavily skewed conversation can be distributed across many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    regexp_replace,
    sequence,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.frames import text_or_empty, use_small_batches
from cohortlens.operators.ordered import SEQ_COL, with_ordered_windows

ESCAPE_CHAR = "\\"
_SUMMARY_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, valid boolean, first_problem string"
)


@dataclass(frozen=True)
class Role:
    """A role's label, its allowed transitions, and whether its text counts toward the loss."""

    label: str
    followed_by: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    loss: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role("System", ("user",), may_open=True),
        "user": Role("User", ("assistant",), may_open=True),
        "assistant": Role("Assistant", ("user", "tool"), may_close=True, loss=True),
        "tool": Role("Tool", ("tool", "assistant")),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `marker`, the role label, `separator`, the text and `end`.

    Text is escaped by doubling backslashes and inserting one after the first character of `marker`
    and of `end`, so neither appears in escaped text and `unescape` restores the original. An
    unknown role is labelled with its URL-encoded name in parentheses. With `loss_on_end`, a turn's
    `end` is included in the loss mask whenever its text is, which teaches the model to stop.
    """

    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    marker: str = "### "
    separator: str = ": "
    end: str = "</turn>\n"
    loss_on_end: bool = False

    def __post_init__(self):
        if any(
            len(control) < 2 or ESCAPE_CHAR in control for control in self._controls()
        ):
            raise ValueError(
                "marker and end need two characters besides spaces, and no backslash"
            )
        if any(self.end.endswith(self.end[:size]) for size in range(1, len(self.end))):
            raise ValueError(
                "end must not begin as it finishes, or a text could run into it"
            )
        labels = [role.label for role in self.roles.values()]
        if len(set(labels)) < len(labels) or not all(
            re.fullmatch(r"\w+", label) for label in labels
        ):
            raise ValueError("Labels must be distinct words")
        if not re.match(r"[^\w%+.*()-]", self.separator):
            raise ValueError("separator must begin with a character that no label has")

    def _controls(self) -> list[str]:
        return [self.marker.strip(), self.end.strip()]

    def escape(self, text: Column) -> Column:
        """Escape `text` so that it contains no control strings."""
        lookahead = "|".join(map(re.escape, [ESCAPE_CHAR, *self._controls()]))
        return regexp_replace(text, f"(?s)(?={lookahead})(.)", r"$1\\")

    def segments(self, turns: DataFrame) -> DataFrame:
        """Explode each (`conv_id`, `turn`, `role`, `text`) row into header, text and end segments.

        Returns `conv_id`, `position` (1-based turn index), `part` (0-based), `text`, `loss` and
        `problem`. Concatenating segments by `position` and `part` gives the formatted conversation.
        Invalid turns are still emitted, with the validation error in `problem`: `unknown_role`,
        `bad_opening`, `bad_transition` or `bad_ending`.

        Turns are ordered by `turn` (nulls last), then role and text; duplicate rows are preserved.
        A null text or role is treated as empty, and a null `conv_id` forms its own group. Other
        columns are ignored, and empty input gives an empty result.
        """
        turns_df = turns.select(
            "conv_id", "turn", text_or_empty("role").alias("role"), "text"
        )
        turns_df = turns_df.withColumn("text", text_or_empty())
        role = col("role")
        n_copies = col("copies")
        copy_index = col("copy")

        def count_duplicates(hot_df: DataFrame) -> DataFrame:
            return hot_df.groupBy(*turns_df.columns).agg(count("*").alias("copies"))

        def get_adjacent_roles(window: WindowSpec) -> dict[str, Column]:
            return {"before": lag(role).over(window), "after": lead(role).over(window)}

        windowed_df = with_ordered_windows(
            turns_df.withColumn("copies", lit(1).cast("long")),
            ["conv_id"],
            [asc_nulls_last("turn"), "role", "text"],
            running={"so_far": n_copies},
            nearby=get_adjacent_roles,
            sized_by=turns,
            merge_hot=count_duplicates,
        ).drop(SEQ_COL)
        prev_role = when(copy_index == 1, col("before")).otherwise(role)
        is_last = col("after").isNull() & (copy_index == n_copies)
        return windowed_df.withColumn(
            "copy", explode(sequence(lit(1), n_copies))
        ).select(
            "conv_id",
            (col("so_far") - n_copies + copy_index).alias("position"),
            inline(self._parts(role)),
            self._problem(prev_role, role, is_last).alias("problem"),
        )

    def _having(self, role: Column, flag: str) -> Column:
        return role.isin(
            [name for name, spec in self.roles.items() if getattr(spec, flag)]
        )

    def _problem(self, prev_role: Column, role: Column, is_last: Column) -> Column:
        """Validate a transition. Null is the start state; any role may follow an unknown role."""
        is_allowed = ~prev_role.isin(list(self.roles))
        for name, spec in self.roles.items():
            is_allowed |= (prev_role == name) & role.isin(list(spec.followed_by))
        return (
            when(~role.isin(list(self.roles)), "unknown_role")
            .when(prev_role.isNull() & ~self._having(role, "may_open"), "bad_opening")
            .when(~is_allowed, "bad_transition")
            .when(is_last & ~self._having(role, "may_close"), "bad_ending")
        )

    def _parts(self, role: Column) -> Column:
        label = concat(lit("("), url_encode(role), lit(")"))
        for name, spec in self.roles.items():
            label = when(role == name, spec.label).otherwise(label)
        loss = self._having(role, "loss")
        parts = [
            (concat(lit(self.marker), label, lit(self.separator)), lit(False)),
            (self.escape(col("text")), loss),
            (lit(self.end), loss & lit(self.loss_on_end)),
        ]
        return array(
            *(
                struct(
                    lit(index).alias("part"),
                    text.alias("text"),
                    loss_mask.alias("loss"),
                )
                for index, (text, loss_mask) in enumerate(parts)
            )
        )

    def parser(self) -> TurnParser:
        """Return a parser for text formatted with this template."""
        roles_by_label = {spec.label: name for name, spec in self.roles.items()}
        return TurnParser(self.marker, self.separator, self.end, roles_by_label)

    def read_back(self, segments: DataFrame) -> DataFrame:
        """Parse and summarise each formatted conversation to verify a lossless round trip.

        Returns `conv_id`, `n_turns`, `turns_sha256` (of role and text, each followed by a newline),
        `loss_chars` and `loss_sha256` (of the unescaped text under the loss mask),
        `formatted_chars`, `valid` and `first_problem`. Hashing is sequential, so each conversation
        is streamed through a single task, which buffers one turn at a time.
        """
        use_small_batches(segments.sparkSession)
        schema = StructType(
            [segments.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA).fields]
        )
        arrow_schema = to_arrow_schema(schema)
        parser = self.parser()

        def summarise_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))
            )
            summaries = (
                (key, *parser.summary(group))
                for key, group in groupby(rows, lambda row: row[0])
            )
            while chunk := list(islice(summaries, 4096)):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )

        sorted_df = segments.repartition("conv_id").sortWithinPartitions(
            "conv_id", "position", "part"
        )
        return sorted_df.select("conv_id", "text", "loss", "problem").mapInArrow(
            summarise_partition, schema
        )


def unescape(text: str) -> str:
    """Reverse `ChatTemplate.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


@dataclass(frozen=True)
class TurnParser:
    """Parses formatted text back into turns on the executors."""

    marker: str
    separator: str
    end: str
    roles_by_label: Mapping[str, str]

    def parse(self, formatted_turn: str) -> tuple[str, str]:
        """Return the role and text of a formatted turn whose `end` has been stripped."""
        label, _, text = formatted_turn.removeprefix(self.marker).partition(
            self.separator
        )
        return self.roles_by_label.get(label, unquote_plus(label[1:-1])), unescape(text)

    def summary(self, segments: Iterable[tuple]) -> tuple:
        """Compute counts and digests for one conversation. `segments` must be sorted."""
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        buffer, first_problem = "", None
        for _, text, loss, problem in segments:
            formatted_chars += len(text)
            first_problem = first_problem or problem
            if loss:
                loss_chars += len(unescaped := unescape(text))
                loss_hash.update(unescaped.encode())
            *complete_turns, buffer = (buffer + text).split(self.end)
            for formatted_turn in complete_turns:
                turns_hash.update(
                    "{}\n{}\n".format(*self.parse(formatted_turn)).encode()
                )
                n_turns += 1
        digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        return n_turns, *digests, formatted_chars, first_problem is None, first_problem

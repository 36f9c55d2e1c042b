r"""Format conversations as training text and parse them back into turns.

A turn is serialized as `### Role: text</turn>` followed by a newline. Within the text, every backslash, every `#`
that follows a `#`, and every `/` that follows a `<` is escaped with a backslash. This keeps both delimiters out of
the text and is reversible: `### </turn>` becomes `#\#\# <\/turn>`.

Formatting is vectorized over each Arrow batch. Segment lengths are converted to cumulative offsets and then to
scatter indices, which are used to copy headers, contents and footers into a single preallocated buffer.
"""

import re
import string
from collections.abc import Collection
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.batches import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    from_raw_bytes,
    map_batches,
    concat_ranges,
    to_raw_bytes,
)
from tallymap.llm.tables import null_to_empty

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"

TURNS_PER_PART = 512

_BACKSLASH, _HASH, _LESS_THAN, _SLASH = b"\\#</"


def _format_header(role: str) -> str:
    """Build a turn header. The role is percent-encoded to escape delimiters, and its first letter is reversibly case-swapped."""
    encoded_role = quote(role, safe="")
    return f"{TURN_START}{encoded_role[:1].swapcase()}{encoded_role[1:]}{ROLE_END}"


def _find_bytes_to_escape(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    previous = np.concatenate([np.zeros(1, np.uint8), content])
    previous[offsets] = 0
    could_start_turn = (previous[:-1] == _HASH) & (content == _HASH)
    could_end_turn = (previous[:-1] == _LESS_THAN) & (content == _SLASH)
    return np.flatnonzero(could_start_turn | could_end_turn | (content == _BACKSLASH))


def _serialize_turns(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Serialize turns into one buffer and return it with the byte offsets of each turn's header, content and footer."""
    encoded_roles = roles.dictionary_encode()
    headers, header_offsets = to_raw_bytes(
        pa.array(map(_format_header, encoded_roles.dictionary.to_pylist())).take(
            encoded_roles.indices
        )
    )
    content, content_offsets = to_raw_bytes(texts)
    footer = np.frombuffer(TURN_END.encode(), np.uint8)

    escape_indices = _find_bytes_to_escape(content, content_offsets)
    content_lengths = np.diff(
        content_offsets + np.searchsorted(escape_indices, content_offsets)
    )
    lengths = np.column_stack(
        [np.diff(header_offsets), content_lengths, np.full(len(texts), len(footer))]
    )
    offsets = lengths_to_offsets(lengths.ravel())
    header_starts, content_starts, footer_starts = offsets[:-1].reshape(-1, 3).T

    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    output[concat_ranges(header_starts, lengths[:, 0])] = headers
    content_indices = concat_ranges(content_starts, content_lengths)
    backslash_indices = escape_indices + np.arange(len(escape_indices))
    output[content_indices[backslash_indices]] = _BACKSLASH
    output[np.delete(content_indices, backslash_indices)] = content
    output[footer_starts[:, None] + np.arange(len(footer))] = footer
    return buffer, offsets


def _to_code_point_offsets(byte_offsets: np.ndarray, utf8: pa.Buffer) -> np.ndarray:
    continuation_bytes = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)


def _chunk_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect sorted `turns` per `conv_id` and `part`, using one shuffle that splits long conversations across tasks."""
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    bucketed_turns = turns.select(
        F.col("conv_id").cast("bigint"),
        F.call_function("div", turn, F.lit(turns_per_part)).alias("stretch"),
        turn.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    position = (
        F.row_number().over(
            Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
        )
        - 1
    )
    return (
        bucketed_turns.withColumn("place", position)
        .groupBy(
            "conv_id",
            "stretch",
            F.floor(F.col("place") / turns_per_part).alias("overflow"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
        .select("conv_id", F.struct("stretch", "overflow").alias("part"), "turns")
    )


def format_conversations(
    turns: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `part`, `text` and `loss_spans`.

    Loss spans are end-exclusive code point ranges covering the text of `trained_roles`. A conversation produces one
    row unless its turn numbers or row count overflow `turns_per_part`, in which case it is split into rows ordered
    by `part`. Turns are sorted by number (nulls last), role and text, and duplicates are preserved. A null role or
    text is treated as empty, rows with a null id form one conversation, and other columns are ignored.
    """
    trained_role_names = pa.array(list(trained_roles), pa.string())

    def format_batch(batch: pa.RecordBatch) -> Columns:
        _, roles, texts = batch["turns"].flatten().flatten()
        turn_offsets = lengths_to_offsets(
            pc.list_value_length(batch["turns"]).to_numpy()
        )
        buffer, byte_offsets = _serialize_turns(roles, texts)

        is_trained = pc.is_in(roles, trained_role_names).to_numpy(zero_copy_only=False)
        char_offsets = _to_code_point_offsets(byte_offsets[:-1], buffer).reshape(-1, 3)
        char_offsets -= np.repeat(
            char_offsets[turn_offsets[:-1], :1], np.diff(turn_offsets), axis=0
        )
        _, starts, ends = char_offsets[is_trained].astype(np.int32).T
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "text": from_raw_bytes(pa.string(), buffer, byte_offsets[3 * turn_offsets]),
            "loss_spans": to_list_array(
                spans, lengths_to_offsets(is_trained)[turn_offsets]
            ),
        }

    schema = (
        "conv_id bigint, part struct<stretch: bigint, overflow: bigint>, text string, "
        "loss_spans array<struct<start: int, end: int>>"
    )
    return map_batches(
        _chunk_conversations(turns, turns_per_part), format_batch, schema
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text back into an array of `role` and `text` structs."""

    def parse_turn(serialized: Column) -> Column:
        header = F.substring_index(serialized, ROLE_END, 1)
        encoded_role = F.substr(header, F.lit(len(TURN_START) + 1))
        first_char = F.translate(
            F.left(encoded_role, F.lit(1)),
            string.ascii_letters,
            string.ascii_letters.swapcase(),
        )
        role = F.url_decode(F.concat(first_char, F.substr(encoded_role, F.lit(2))))
        text = _unescape(F.substr(serialized, F.length(header) + len(ROLE_END) + 1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )

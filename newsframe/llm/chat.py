"""Chat formatting: turns become template text by columnar byte assembly.

Each turn is written as ``<|im_start|>role``, a newline, its text and ``<|im_end|>`` with a
newline; a conversation is its turns' pieces one after the other. The pieces of a whole batch
are laid out in one preallocated buffer: lengths and running offsets say where every header
and text goes, and NumPy copies each column there in one step.

Control strings of common chat templates inside a text (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) get a backslash after their first character, one more if they have some, so a
text can neither open nor close a turn and is read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.words import pieces, text_bytes, with_fields

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
_CONTROL = r"(/?s>|\||/?INST\])"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3")


def assemble(columns: list[pa.Array | str], rows: int) -> pa.Array:
    """Row by row concatenation of string columns and constants, in one buffer."""
    parts = []
    for column in columns:
        if isinstance(column, str):
            data = np.frombuffer(column.encode(), np.uint8)
            parts.append((np.tile(data, rows), np.arange(rows + 1) * len(data)))
        else:
            parts.append(text_bytes(column))
    lengths = np.array([np.diff(offsets) for _, offsets in parts])
    bounds = np.zeros(rows + 1, np.int64)
    np.cumsum(lengths.sum(axis=0), out=bounds[1:])
    into = bounds[:-1] + np.cumsum(lengths, axis=0) - lengths
    out = np.empty(bounds[-1], np.uint8)
    for (data, offsets), start, n in zip(parts, into, lengths, strict=True):
        out[np.arange(len(data)) + np.repeat(start - offsets[:-1], n)] = data
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(bounds), pa.py_buffer(out))


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, ``loss_from`` and ``loss_to`` to every turn.

    ``formatted`` is the turn's piece of template text. The characters from ``loss_from`` up to
    ``loss_to`` of it (code points) are what a model learns to say: the text of an assistant
    turn, nothing of any other. Null roles and texts count as empty. Turns are formatted where
    they lie, without a shuffle; existing columns of these names are replaced.
    """
    turns = turns.drop("formatted", "loss_from", "loss_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            role = pc.fill_null(batch.column("role"), "")
            safe = pc.replace_substring(pc.replace_substring(escape(role), "\\", "\\\\"), "\n", "\\n")
            text = escape(pc.fill_null(batch.column("text"), ""))
            piece = assemble([OPEN, safe, "\n", text, CLOSE], batch.num_rows).cast(pa.string())
            start = pc.add(pc.utf8_length(safe), len(OPEN) + 1)
            size = pc.if_else(pc.equal(role, "assistant"), pc.utf8_length(text), 0)
            yield batch.append_column("formatted", piece).append_column("loss_from", start.cast(pa.int64())).append_column("loss_to", pc.add(start, size).cast(pa.int64()))

    return turns.mapInArrow(write, with_fields(turns, "formatted string, loss_from bigint, loss_to bigint"))


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    head, _, rest = piece.removeprefix(OPEN).partition("\n")
    role = head.replace("\\\\", "\0").replace("\\n", "\n").replace("\0", "\\")
    return tuple(unescape(pa.array([role, rest.removesuffix(CLOSE)])).to_pylist())


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: one row for each conversation with counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text and newline of each turn in order, and
    ``loss_sha256`` the text under the loss mask. Turns are ordered by ``turn``, equal ones by
    their piece; null ``conv_id`` is a conversation of its own. Turns stream through sorted
    partitions, so a conversation of any length takes no more memory than a batch.
    """
    laid = formatted.select("conv_id", "turn", "formatted", "loss_from", "loss_to").repartition(F.col("conv_id"))
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, open_id, state = [], None, None

        def flush() -> pa.RecordBatch:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = list(zip(*done, strict=True)) or [[]] * 6
            types = [first_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def close() -> None:
            n, turns, loss_chars, loss, chars = state
            done.append((open_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            first_type = batch.schema.field("conv_id").type
            texts = batch.column("formatted").to_pylist()
            learned = unescape(pa.array([t[a:b] for t, a, b in zip(texts, batch.column("loss_from").to_pylist(), batch.column("loss_to").to_pylist(), strict=True)], pa.string())).to_pylist()
            for conv, piece, said in zip(batch.column("conv_id").to_pylist(), texts, learned, strict=True):
                if state is None or conv != open_id:
                    if state is not None:
                        close()
                    open_id, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(said)
                state[3].update(said.encode())
                state[4] += len(piece)
            yield flush()
            done = []
        if state is not None:
            close()
            yield flush()

    return laid.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )

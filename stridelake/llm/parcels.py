"""Shuffle narrow numeric tables as batched binary messages.

With one row per token, Spark's per-row overhead would exceed the actual computation. Instead, each task splits its
table into one slice per receiving group and shuffles each slice as a single row, called a message, similar to how
blocked matrix factorisation exchanges its factors.

Messages shrink as the number of groups grows. Small ones are therefore sliced and concatenated with no per-message
processing, and at worst cost the same as plain rows. Only large messages are compressed individually.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stridelake.llm import arrays
from stridelake.llm.tasks import Columns, map_groups

MESSAGE_SCHEMA = "receiver long, sender long, n_rows long, layout string, content binary, kind string"

_COMPRESSION_THRESHOLD = 1024


def _downcast(column: np.ndarray) -> np.ndarray:
    is_non_negative_int = column.dtype.kind in "iu" and column.min(initial=0) >= 0
    return (
        column.astype(np.min_scalar_type(column.max(initial=0)))
        if is_non_negative_int
        else column
    )


def _recode_large_payloads(
    payloads: pa.Array,
    n_rows: np.ndarray,
    width: int,
    recode: Callable[[pa.Buffer, int], bytes],
) -> pa.Array:
    is_large = n_rows * width >= _COMPRESSION_THRESHOLD
    recoded = [
        recode(payloads[index].as_buffer(), int(n_rows[index]))
        for index in np.flatnonzero(is_large)
    ]
    return (
        pc.replace_with_mask(
            payloads, pa.array(is_large), pa.array(recoded, payloads.type)
        )
        if recoded
        else payloads
    )


def _compress(records: pa.Buffer, n_rows: int) -> bytes:
    """Byte-shuffle and zstd-compress records. Bytes grouped by position compress far better than whole records."""
    return pa.compress(
        np.frombuffer(records, np.uint8).reshape(n_rows, -1).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress(width: int, content: pa.Buffer, n_rows: int) -> bytes:
    return (
        np.frombuffer(pa.decompress(content, n_rows * width, "zstd"), np.uint8)
        .reshape(width, n_rows)
        .T.tobytes()
    )


def slice_into_messages(
    kind: str,
    sender: int,
    receivers: np.ndarray,
    n_rows: np.ndarray,
    **columns: np.ndarray,
) -> pa.Table:
    """Split equal-length columns into consecutive slices of `n_rows` rows, producing one message per receiver."""
    records = np.rec.fromarrays(
        [_downcast(column) for column in columns.values()], names=list(columns)
    )
    payloads = arrays.binary_array(
        records.view(np.uint8), arrays.lengths_to_offsets(n_rows) * records.itemsize
    )
    return pa.table(
        {
            "receiver": receivers.astype(np.int64),
            "sender": np.full(len(n_rows), sender),
            "n_rows": n_rows,
            "layout": pa.repeat(
                " ".join(map(":".join, records.dtype.descr)), len(n_rows)
            ),
            "content": _recode_large_payloads(
                payloads, n_rows, records.itemsize, _compress
            ),
            "kind": pa.repeat(kind, len(n_rows)),
        }
    )


def build_message(
    kind: str, sender: int, receiver: int, **columns: np.ndarray
) -> pa.Table:
    """Build a single message containing all rows."""
    return slice_into_messages(
        kind,
        sender,
        np.array([receiver]),
        np.array([len(next(iter(columns.values())))]),
        **columns,
    )


def scatter(
    kind: str, sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Like `slice_into_messages`, but with one `receivers` entry per row. Rows must be sorted by receiver."""
    run_starts, n_rows = arrays.find_runs(arrays.mark_run_starts(receivers))
    return slice_into_messages(kind, sender, receivers[run_starts], n_rows, **columns)


class Inbox:
    """The messages received by group `number`, sorted by sender."""

    def __init__(self, messages: pa.Table):
        self.number: int = messages["receiver"][0].as_py()
        self._rows = messages.sort_by("sender")
        self._opened: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def _of_kind(self, kind: str) -> pa.Table:
        return self._rows.filter(pc.equal(self._rows["kind"], kind))

    def _open(self, kind: str) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Decode the messages of `kind`. For each layout, yield a mask over all their rows and the matching records."""
        messages = self._of_kind(kind)
        codes, layouts = arrays.factorize(messages["layout"])
        n_rows = messages["n_rows"].to_numpy()
        for code, layout in enumerate(layouts.to_pylist()):
            record_dtype = np.dtype(
                [tuple(field.split(":")) for field in layout.split()]
            )
            has_layout = codes == code
            payloads = arrays.to_contiguous_array(
                messages["content"].filter(has_layout)
            )
            width = record_dtype.itemsize
            decompressed = _recode_large_payloads(
                payloads,
                n_rows[has_layout],
                width,
                functools.partial(_decompress, width),
            )
            yield np.repeat(has_layout, n_rows), arrays.flatten_bytes(decompressed)[
                0
            ].view(record_dtype)

    def column(self, kind: str, name: str, dtype: type = np.int64) -> np.ndarray:
        """Return column `name`, concatenated across all messages of `kind`."""
        if kind not in self._opened:
            self._opened[kind] = list(self._open(kind))
        values = np.zeros(sum(len(records) for _, records in self._opened[kind]), dtype)
        for row_mask, records in self._opened[kind]:
            values[row_mask] = records[name]
        return values

    def reply(self, request_kind: str, kind: str, **columns: np.ndarray) -> pa.Table:
        """Build replies to the `request_kind` messages, with one row per request row in the same order."""
        requests = self._of_kind(request_kind)
        return slice_into_messages(
            kind,
            self.number,
            requests["sender"].to_numpy(),
            requests["n_rows"].to_numpy(),
            **columns,
        )


def messages_to_columns(messages: Iterable[pa.Table]) -> Columns:
    """Concatenate message tables into columns matching `MESSAGE_SCHEMA`."""
    combined = pa.concat_tables(messages)
    return dict(zip(combined.column_names, combined.columns))


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return only the messages of the given kinds."""
    return messages.filter(col("kind").isin(*kinds))


def route_to_senders(messages: DataFrame) -> DataFrame:
    """Swap `sender` and `receiver` to route each message back to its sender."""
    return messages.withColumns({"receiver": col("sender"), "sender": col("receiver")})


def map_inboxes(
    sources: Iterable[DataFrame], handler: Callable[[Inbox], Columns], schema: str
) -> DataFrame:
    """Group messages by receiver, apply `handler` to each inbox and return the resulting rows."""
    messages = functools.reduce(DataFrame.unionByName, sources)
    return map_groups(
        messages, ["receiver"], lambda group: handler(Inbox(group)), schema
    )


def exchange_messages(
    sources: Iterable[DataFrame], handler: Callable[[Inbox], Iterable[pa.Table]]
) -> DataFrame:
    """Group messages by receiver, apply `handler` to each inbox and return the outgoing messages."""
    return map_inboxes(
        sources, lambda inbox: messages_to_columns(handler(inbox)), MESSAGE_SCHEMA
    )


def build_partial_sums(sender: int, *amounts: float) -> pa.Table:
    """Build messages with a group's partial sums. Amounts are encoded as text so Spark can sum them natively."""
    messages = scatter(
        "totals", sender, np.arange(len(amounts)), amount=np.zeros(len(amounts))
    )
    text_payloads = pa.array([f"{amount:.6f}" for amount in amounts], pa.large_binary())
    return messages.set_column(
        messages.schema.get_field_index("content"), "content", text_payloads
    )


def collect_totals(messages: DataFrame, n_totals: int) -> list[float]:
    """Sum the first `n_totals` amounts of `build_partial_sums` across groups. Decimals make sums order-independent."""
    amount = col("content").cast("string").cast("decimal(28, 6)")
    sums = [F.sum(when(col("receiver") == index, amount)) for index in range(n_totals)]
    return list(map(float, filter_by_kind(messages, "totals").agg(*sums).first()))

"""Chat conversations as prefix-target training examples.

Every assistant turn is an example of its own: all turns before it are the
context and only its text is trainable. The examples of a conversation are
prefixes of one formatted text, so that text is stored once, turn by turn with
its offset, and an example names how much of it is its context. Storage stays
proportional to the conversation instead of its square; ``full_examples``
spells out the examples a trainer asks for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
BATCH_CHARS = 4_000_000
# Control strings of this template and of other common ones: <|...|>, <s>,
# </s>, [INST] and [/INST]. Inside texts a backslash follows their first
# character; one that already has backslashes there gets one more.
CONTROL_REST = r"(?:\||/?s>|/?INST\])"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*{CONTROL_REST})", r"$1\\")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{CONTROL_REST})", "$1")


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape_text(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    return unescape_text(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) for training.

    Returns one row per turn: conv_id, position (from 1, by turn; equal turns
    by role and text), formatted (the marked and escaped turn), context_chars
    (characters of the conversation before it), and for each assistant turn
    loss_start and loss_chars, the trainable span within ``formatted``. A row
    with a span is an example whose context is the conversation's first
    ``context_chars`` characters. NULL role and text are empty, repeated rows
    are turns of their own, a NULL conv_id is one conversation; other columns
    are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(OPEN), escape_role(F.col("role")), F.lit("\n"))
    body = escape_text(F.col("text"))
    reply = F.col("role") == "assistant"
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    rows = rows.select(
        "*",
        F.concat(head, body, F.lit(CLOSE)).alias("formatted"),
        F.when(reply, F.length(head)).cast("long").alias("loss_start"),
        F.when(reply, F.length(body)).cast("long").alias("loss_chars"),
    )
    before = F.sum(F.length("formatted")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("position"),
        "formatted",
        F.coalesce(before, F.lit(0)).cast("long").alias("context_chars"),
        "loss_start",
        "loss_chars",
    )


TURN = "conv_id long, position long, formatted string, loss_start long, loss_chars long"


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each wanted turn's context beside it; rows are sorted by conversation and
    position. Holds one conversation's text and about ``BATCH_CHARS`` of output."""
    names = ["conv_id", "position", "formatted", "loss_start", "loss_chars"]
    schema = pa.schema([(n, pa.string() if n == "formatted" else pa.int64()) for n in names] + [("context", pa.string())])
    current, before, done, chars = None, "", [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if current != (row["conv_id"],):
                current, before = (row["conv_id"],), ""
            row["context"] = before if row.pop("wanted") else None
            before += row["formatted"]
            done.append(row)
            chars += len(row["formatted"]) + len(row["context"] or "")
            if chars > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, chars = [], 0
    yield pa.RecordBatch.from_pylist(done, schema)


def _expanded(formatted: DataFrame, wanted: Column) -> DataFrame:
    """All turns in order, the wanted ones with their ``context``."""
    turns = formatted.select("conv_id", "position", "formatted", "loss_start", "loss_chars", wanted.alias("wanted"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_contexts, f"{TURN}, context string")


def full_examples(formatted: DataFrame, chosen: DataFrame) -> DataFrame:
    """Spell out the examples ``chosen`` (conv_id, position): context and reply text.

    The output grows with the square of a conversation's length, so choose what
    a training step needs.
    """
    marks = chosen.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_position")).distinct()
    marked = formatted.join(marks, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_position")), "left")
    examples = _expanded(marked, F.col("_position").isNotNull() & F.col("loss_start").isNotNull()).where("context is not null")
    return examples.withColumnsRenamed({"position": "target", "formatted": "reply"})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running digests over rows sorted by conversation and position; holds one batch at a time."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_examples", pa.int64())]
    )
    current, state = None, None

    def closed() -> list:
        turns, n, loss, chars, total, examples = state
        return [current[0], n, turns.hexdigest(), chars, loss.hexdigest(), total, examples]

    for batch in batches:
        done = []
        for conv, role, text, size, trainable in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "chars", "trainable"))):
            if current != (conv,):
                if state:
                    done.append(closed())
                current, state = (conv,), [hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
            state[0].update(f"{role}\n{text}\n".encode())
            state[1] += 1
            state[4] += size
            if trainable is not None:
                state[2].update(trainable.encode())
                state[3] += len(trainable)
                state[5] += 1
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if state:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, closed()))], schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, the turns and the trainable text recovered from ``formatted``.

    Digests are taken in order over one conversation at a time without holding
    it: turns as role, line feed, text, line feed; loss text with nothing between.
    The trainable text is cut out of every full example, context and reply together.
    """
    inner = F.expr(f"substring(formatted, {len(OPEN) + 1}, length(formatted) - {len(OPEN) + len(CLOSE)})")
    role_end = F.locate("\n", F.col("inner"))
    example = F.concat("context", "formatted")
    loss_start = F.length("context") + F.col("loss_start") + 1
    turns = _expanded(formatted, F.col("loss_start").isNotNull()).withColumn("inner", inner).select(
        "conv_id",
        "position",
        unescape_role(F.substring("inner", F.lit(1), role_end - 1)).alias("role"),
        unescape_text(F.substring("inner", role_end + 1, F.length("inner"))).alias("text"),
        F.length("formatted").cast("long").alias("chars"),
        unescape_text(F.substring(example, loss_start.cast("int"), F.col("loss_chars").cast("int"))).alias("trainable"),
    )
    # The turns are still together and in order.
    return turns.mapInArrow(
        _digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long",
    )

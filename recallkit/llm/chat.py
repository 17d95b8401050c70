"""Format conversations as training text with a loss mask, and parse them back to verify a lossless round trip."""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallkit.llm.template_compiler import CompiledTemplate, compile_template

TURNS_PER_ROW = 1024

_ESCAPE_PATTERN = re.compile(r"\\(\d+);")
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, the control strings to escape in its input, and a regex for parsing rendered turns.

    See `template_syntax` for the template language. The regex must define the named groups `role` and `text`.
    """

    template: str
    controls: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def escaper(self) -> Callable[[str], str]:
        r"""Return a function that escapes backslashes and the first character of each control string as `\code;`.

        Partial control strings at either end of a text are also escaped, so concatenation cannot complete them.
        """
        if not all(
            re.search(r"^[^\\\d;]", control) and "\\" not in control
            for control in self.controls
        ):
            raise ValueError(
                "a control string must hold no backslash, and start with neither a digit nor a semicolon"
            )
        splits = [
            (control[:n], control[n:])
            for control in self.controls
            for n in range(1, len(control))
        ]
        targets = [(control, "") for control in ("\\", *self.controls)] + [
            (prefix, r"\Z") for prefix, _ in splits
        ]
        pattern = re.compile(
            "|".join(
                f"{re.escape(text[0])}(?={re.escape(text[1:])}{end})"
                for text, end in targets
            )
        )
        suffixes = tuple(suffix for _, suffix in splits)

        def escape(text: str) -> str:
            escaped = pattern.sub(lambda match: f"\\{ord(match[0])};", text)
            return (
                f"\\{ord(text[0])};{escaped[1:]}"
                if escaped.startswith(suffixes)
                else escaped
            )

        return escape


TURN_TAGS = ChatFormat(
    template="""\
{%- for message in messages -%}
    <turn>{{ message.role }}<text>
    {%- if message.role in trained_roles -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    </turn>{{ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}<turn>assistant<text>{% endif -%}
""",
    controls=("<turn>", "<text>", "</turn>"),
    turn_pattern=r"<turn>(?P<role>.*?)<text>(?P<text>.*?)</turn>\n",
    constants={"trained_roles": ("assistant",), "add_generation_prompt": False},
)


def unescape(text: str) -> str:
    """Reverse the escaping applied by any `ChatFormat`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TURN_TAGS,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as (conv_id, first_turn, text, loss_spans).

    `loss_spans` holds the (start, stop) code point offsets covered by the template's `generation` tags. A
    conversation produces one row if it has at most `turns_per_row` turns, all numbered below that limit. Longer
    conversations are split across tasks; concatenating their rows in `first_turn` order gives the same text.

    Null roles and texts are treated as empty. Rows with duplicate turn numbers are all kept, ordered by role and
    text. A null turn sorts after the turns numbered below `turns_per_row`. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored.
    """
    template = compile_template(
        chat_format.template, chat_format.constants, chat_format.escaper()
    )
    chunk_index = expr(f"coalesce(turn, 0) DIV {turns_per_row:d}").alias("stretch")
    chunk_key = struct(
        col("conv_id").cast("bigint").alias("conv_id"), chunk_index
    ).alias("part")
    rows = turns.select(
        chunk_key,
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    # Derive each turn's index in its conversation from the chunk sizes, so the texts are shuffled only once.
    conv_window = Window.partitionBy("part.conv_id")
    offset = F.sum("count").over(conv_window.orderBy("part.stretch")) - col("count")
    chunks = (
        rows.groupBy("part")
        .count()
        .withColumns({"before": offset, "length": F.sum("count").over(conv_window)})
    )
    sort_cols = asc_nulls_last("turn"), "role", "text"
    index = col("before") + row_number().over(
        Window.partitionBy("part").orderBy(*sort_cols)
    )
    numbered = (
        rows.join(chunks, "part")
        .withColumn("index", index)
        .sortWithinPartitions("part", *sort_cols)
    )

    schema = "conv_id bigint, first_turn bigint, text string, loss_spans array<struct<start: bigint, stop: bigint>>"
    messages = numbered.select(
        "part.*", "index", "length", "role", col("text").alias("content")
    )
    return _map_rows(
        messages,
        partial(_render_turns, template=template, turns_per_row=turns_per_row),
        schema,
    )


def summarize_formatted_conversations(
    formatted: DataFrame, chat_format: ChatFormat = TURN_TAGS
) -> DataFrame:
    """Parse formatted rows and return (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).

    `turns_sha256` hashes each turn's role and text, each followed by a line feed. The loss columns cover the
    unescaped text within the loss spans. A digest cannot be computed across tasks, so all rows of a conversation
    are streamed through one task.
    """
    sorted_rows = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    summarize = partial(
        _digest_conversations,
        turn_pattern=re.compile(chat_format.turn_pattern, re.DOTALL),
    )
    return _map_rows(
        sorted_rows.select("conv_id", "text", "loss_spans"), summarize, schema
    )


def _render_turns(
    turns: Iterator[dict], template: CompiledTemplate, turns_per_row: int
) -> Iterator[tuple]:
    for (conv_id, _), chunk in groupby(turns, itemgetter("conv_id", "stretch")):
        for batch in batched(chunk, turns_per_row):
            out = []
            for turn in batch:
                turn.update(
                    index0=turn["index"] - 1,
                    first=turn["index"] == 1,
                    last=turn["index"] == turn["length"],
                )
                if turn["first"]:
                    template.opening(turn, out)
                template.turn(turn, out)
                if turn["last"]:
                    template.closing(turn, out)
            segments = [
                ("".join(text for text, _ in run), in_loss)
                for in_loss, run in groupby(out, itemgetter(1))
            ]
            stops = accumulate(len(text) for text, _ in segments)
            spans = [
                (stop - len(text), stop)
                for (text, in_loss), stop in zip(segments, stops)
                if in_loss and text
            ]
            yield conv_id, batch[0]["index0"], "".join(
                text for text, _ in segments
            ), spans


def _digest_conversations(
    rows: Iterator[dict], turn_pattern: re.Pattern
) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in conv_rows:
            formatted_chars += len(row["text"])
            for turn in turn_pattern.finditer(row["text"]):
                n_turns += 1
                turns_hash.update(
                    f"{unescape(turn['role'])}\n{unescape(turn['text'])}\n".encode()
                )
            for span in row["loss_spans"]:
                loss_text = unescape(row["text"][span["start"] : span["stop"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through `transform`, one batch at a time."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(
            transform(row for batch in batches for row in batch.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    return rows.mapInArrow(transform_batches, schema)

"""Format conversations as training text with a loss mask, using a compiled chat template.

Turns are streamed in order and rendered one at a time, so a full conversation never has to be collected. Long
conversations are partitioned across tasks by turn number and emitted in multiple parts.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr

from candlemill.llm.frames import text_or_empty
from candlemill.llm.templates import TURN_VARIABLES, compile_template
from candlemill.llm.workers import map_rows

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
PART_SCHEMA = (
    f"conv_id long, first_turn long, n_turns long, is_whole boolean, {_RENDERED_SCHEMA}"
)
_AUDIT_SCHEMA = "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>"

TAGGED_TEMPLATE = """\
{{ begin }}{% for message in messages -%}
<turn><role>{{ message.role }}</role>
{%- if message.role == trained_role -%}
    {% generation %}{{ message.content }}{% endgeneration %}
{%- else -%}
    {{ message.content }}
{%- endif -%}
</turn>
{% endfor %}{% if add_generation_prompt %}<turn><role>{{ trained_role }}</role>{% endif %}"""

_TAGGED_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\([0-9a-f]+);")


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings to escape in roles and text to prevent injection."""

    template: str = TAGGED_TEMPLATE
    control_strings: tuple[str, ...] = (
        "<chat>",
        "<turn>",
        "</turn>",
        "<role>",
        "</role>",
    )
    constants: Mapping[str, str | int] = field(
        default_factory=lambda: {
            "begin": "<chat>\n",
            "trained_role": "assistant",
            "add_generation_prompt": False,
        }
    )


def _escape_char(character: str) -> str:
    return f"\\{ord(character):x};"


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and the first character of each control string as `\\hex;`.

    Partial control strings at the start or end of a text are also escaped, since adjacent text could complete them.
    """
    splits = [
        (control[:index], control[index:])
        for control in control_strings
        for index in range(1, len(control))
    ]
    unsafe_patterns = [
        r"\\",
        *(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        ),
    ]
    unsafe_patterns += [
        rf"{re.escape(prefix[0])}(?={re.escape(prefix[1:])}\Z)" for prefix, _ in splits
    ]
    pattern = re.compile("|".join(unsafe_patterns))
    suffixes = tuple(suffix for _, suffix in splits)

    def escape(text: str) -> str:
        start = int(text.startswith(suffixes))
        return "".join(map(_escape_char, text[:start])) + pattern.sub(
            lambda match: _escape_char(match[0]), text[start:]
        )

    return escape


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _ordered_turns(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Bucket and sort turns by number, adding each bucket's offset (`before`) and the conversation length (`total`)."""
    bucketed = turns.select(
        expr(
            f"struct(CAST(conv_id AS long) AS conv_id, turn DIV {stretch_turns} AS number)"
        ).alias("stretch"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("stretch.number"))
    )
    counts = bucketed.groupBy("stretch").count()
    counts = counts.withColumns(
        {
            "before": running_count - col("count"),
            "total": F.sum("count").over(conv_window),
        }
    )
    # Repartition explicitly on the key so each bucket stays in one partition regardless of the join strategy.
    ordered = bucketed.repartition("stretch").join(counts, "stretch", "left")
    ordered = ordered.sortWithinPartitions(
        "stretch", asc_nulls_last("turn"), "role", "text"
    )
    return ordered.select("stretch.conv_id", "before", "total", "role", "text")


def _text_and_spans(
    fragments: list[tuple[str, bool]],
) -> tuple[str, list[tuple[int, int]]]:
    spans, position = [], 0
    for in_loss_mask, group in groupby(fragments, itemgetter(1)):
        length = sum(len(text) for text, _ in group)
        if in_loss_mask and length:
            spans.append((position, position + length))
        position += length
    return "".join(text for text, _ in fragments), spans


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    stretch_turns: int = 128,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render `conv_id`, `turn`, `role` and `text` rows into parts with `text` and `loss_spans` (in code points).

    A typical conversation produces one part with `is_whole` set. It is split at turn boundaries if its turn numbers
    cross a multiple of `stretch_turns` or its text exceeds `part_chars`. Concatenating the parts in `first_turn`
    order gives the full conversation.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are rendered as repeated turns.
    Null roles and texts are treated as empty strings, and all rows with a null `conv_id` form one conversation.
    Other columns are ignored. Empty input produces empty output.
    """
    escape = make_escaper(chat_format.control_strings)
    render_prefix, render_turn, render_suffix = compile_template(
        chat_format.template, chat_format.constants, escape
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, offset, total_turns), bucket in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            indexed_turns = enumerate(bucket, offset)
            while True:
                fragments, n_turns, n_chars = [], 0, 0
                for index, (*_, role, text) in indexed_turns:
                    is_first = index == 0
                    is_last = index == total_turns - 1
                    context = dict(
                        zip(
                            TURN_VARIABLES,
                            (role, text, index, total_turns, is_first, is_last),
                            strict=True,
                        )
                    )
                    for renderer in (
                        [render_prefix] * is_first
                        + [render_turn]
                        + [render_suffix] * is_last
                    ):
                        renderer(context, fragments)
                    n_turns = n_turns + 1
                    n_chars = n_chars + len(role) + len(text) + 1
                    if n_chars >= part_chars:
                        break
                if not n_turns:
                    break
                yield conv_id, index + 1 - n_turns, n_turns, n_turns == total_turns, *_text_and_spans(
                    fragments
                )

    return map_rows(_ordered_turns(turns, stretch_turns), render_partition, PART_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a part rendered in the default format into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TAGGED_TURN_PATTERN.findall(text)
    ]


def _audit_conversation(parts: Iterable[tuple]) -> tuple:
    """Compute checksums and counts for one conversation. Each part's last two fields are its text and loss spans."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for *_, text, spans in parts:
        parsed_turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(parsed_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _audit_single_part(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, first_turn, is_whole, *rendered in parts:
        yield conv_id, first_turn, *(
            (_audit_conversation([rendered]), None, None)
            if is_whole
            else (None, *rendered)
        )


def _audit_multipart(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(rows, itemgetter(0)):
        _, _, audit, *rendered = next(conv_parts)
        yield conv_id, (
            tuple(audit.values())
            if audit
            else _audit_conversation(chain([rendered], conv_parts))
        )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse conversations rendered in the default format and checksum their turns and the text in their loss spans.

    Single-part conversations are audited before the shuffle. Only multipart conversations have their text shuffled,
    and their parts are hashed incrementally in order.
    """
    projected = parts.select("conv_id", "first_turn", "is_whole", "text", "loss_spans")
    partial_audits = map_rows(
        projected,
        _audit_single_part,
        f"conv_id long, first_turn long, audit {_AUDIT_SCHEMA}, {_RENDERED_SCHEMA}",
    )
    ordered = partial_audits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        ordered, _audit_multipart, f"conv_id long, audit {_AUDIT_SCHEMA}"
    ).select("conv_id", "audit.*")

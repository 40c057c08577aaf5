"""Chat template rendering with round-trip validation.

Text containing the template's own markers could inject a turn or terminate one early. To prevent this, each rendered
conversation is parsed and compared with its source turns, and the escape level is raised until they match. Most
conversations need no escaping. The implementation uses only built-in Spark SQL functions.

    conversation = begin turn*
    turn         = opening(role) content closing(role) | header content separator content footer
    content      = any text without a control string
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.llm.corpus import bind_once, sanitize_text, expand_struct

# Escape levels. CONTROLS inserts a backslash after the first character of each control string. LOOKALIKES also adds a
# backslash to text that already looks escaped, which would otherwise lose one when unescaped.
VERBATIM, CONTROLS, LOOKALIKES = LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat markers. `roles` maps roles to opening and closing markers. Other roles use `named` (header, separator,
    footer), with the role name between the first two. A marker is a control string with optional whitespace padding.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]

    def __post_init__(self):
        controls, openings = self.controls, self._openings
        if any(
            len(control) < 2 or re.search(r"[\s\\]", control) for control in controls
        ):
            raise InputError(
                "A control string needs two characters or more, none of them white space or a backslash"
            )
        for first, second in product(controls, repeat=2):
            suffix_overlaps = any(
                second.startswith(first[start:]) for start in range(1, len(first))
            )
            if suffix_overlaps or (second != first and second in first):
                raise InputError(
                    f"The control strings {first} and {second} can overlap"
                )
        if any(
            [marker.strip() for marker in self._markers].count(opening) > 1
            for opening in map(str.strip, openings)
        ):
            raise InputError("Each kind of turn needs an opening marker of its own")

    @property
    def controls(self) -> list[str]:
        """The control strings reserved by the template."""
        return sorted({marker.strip() for marker in self._markers})

    def frame(self, turn: Column, level: Column) -> Column:
        """Render a turn (role, text) as an array of three strings: prefix, escaped text and suffix."""
        header, separator, footer = map(F.lit, self.named)
        prefix = F.concat(header, self.escape(turn["role"], level), separator)
        suffix = footer
        for role, (opening, closing) in self.roles.items():
            prefix = F.when(turn["role"] == role, opening).otherwise(prefix)
            suffix = F.when(turn["role"] == role, closing).otherwise(suffix)
        return F.array(prefix, self.escape(turn["text"], level), suffix)

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into turns (role, text). Return null if the input is null or malformed."""

        def parse_turns(body: Column) -> Column:
            segments = F.array_remove(
                F.split(body, f"(?={_alternation_pattern(self._openings)})"), ""
            )
            parsed = F.transform(segments, self._parse_turn)
            return bind_once(
                parsed, lambda turns: F.when(F.forall(turns, F.isnotnull), turns)
            )

        return bind_once(_strip_delimiters(formatted, self.begin, ""), parse_turns)

    def escape(self, content: Column, level: Column) -> Column:
        """Escape `content` at the given level, one of `LEVELS`."""
        pattern = F.when(level == CONTROLS, self._broken_by("")).otherwise(
            self._broken_by(r"\\*+")
        )
        return F.when(level == VERBATIM, content).otherwise(
            F.regexp_replace(content, pattern, F.lit(r"$0\\"))
        )

    def unescape(self, content: Column) -> Column:
        """Unescape `content`. The escape level is not needed."""
        escaped_pattern = self._broken_by(r"\\++")
        return F.regexp_replace(content, rf"({escaped_pattern})\\", "$1")

    @property
    def _markers(self) -> list[str]:
        return [
            *filter(None, [self.begin]),
            *(marker for pair in self.roles.values() for marker in pair),
            *self.named,
        ]

    @property
    def _openings(self) -> list[str]:
        return [*(opening for opening, _ in self.roles.values()), self.named[0]]

    def _parse_turn(self, segment: Column) -> Column:
        header, separator, footer = self.named
        fields = F.split(
            _strip_delimiters(segment, header, footer), re.escape(separator)
        )
        for role, (opening, closing) in self.roles.items():
            role_fields = F.array(
                F.lit(role), _strip_delimiters(segment, opening, closing)
            )
            fields = F.when(segment.startswith(opening), role_fields).otherwise(fields)

        def build_turn(values: Column) -> Column:
            has_no_controls = F.forall(
                values, lambda field: ~field.rlike(_alternation_pattern(self.controls))
            )
            role, text = (
                self.unescape(values[index]).alias(name)
                for index, name in enumerate(("role", "text"))
            )
            return F.when((F.size(values) == 2) & has_no_controls, F.struct(role, text))

        return bind_once(fields, build_turn)

    def _broken_by(self, gap_pattern: str) -> str:
        """Build a regex for a control string's first character when followed by `gap_pattern` and its remainder."""
        branches = (
            f"(?<={re.escape(control[0])})(?={gap_pattern}{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"{_first_char_class(self.controls)}(?:{'|'.join(branches)})"


# Instruction-style template, with bracketed markers for the system, user and assistant roles.
INST_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS] ", " [/SYS]"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("[REPLY] ", "</s>"),
    },
    named=("[ROLE] ", " [SAYS] ", " [/ROLE]"),
)
# Header-style template, in which every turn starts with a header containing its role.
HEADER_TEMPLATE = ChatTemplate(
    "<|begin_of_text|>",
    {},
    ("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"),
)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INST_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render `turns_df` (conv_id, turn, role, text) as one row per conversation, using a single shuffle.

    `formatted` is the rendered text, and `escape_level` is the lowest of `LEVELS` at which `template.parse` recovers
    the original turns. `loss_spans` is the loss mask: for each turn whose role is in `loss_roles`, in order, the
    `start` and `end` of its text as UTF-8 byte offsets into `formatted`, excluding the surrounding markers.

    Null roles and texts are treated as empty, and texts are never truncated. A null `turn` sorts first, ties are broken
    by role and then text, and duplicate rows become repeated turns. Rows with a null `conv_id` are dropped. Other
    columns are ignored, and empty input produces no rows. Like a document, each conversation must fit in one string.
    """
    turn_struct = F.struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    # Repartition first: map-side aggregation would not reduce the data and would only add another sort of the texts.
    partitioned_df = (
        turns_df.filter("conv_id IS NOT NULL")
        .select("conv_id", turn_struct.alias("turn"))
        .repartition("conv_id")
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list("turn")), lambda turn: turn.dropFields("turn")
    )
    chats_df = partitioned_df.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    source_turns = F.col("turns")

    def try_render(level: Column) -> Column:
        """Render at the given escape level, or return null if the round trip fails."""

        def join_and_validate(parts: Column) -> Column:
            def build_result(text: Column) -> Column:
                spans = _loss_spans(
                    source_turns, parts, len(template.begin.encode()), loss_roles
                )
                fields = (
                    text.alias("formatted"),
                    spans.alias("loss_spans"),
                    level.alias("escape_level"),
                )
                return F.when(template.parse(text) == source_turns, F.struct(*fields))

            return bind_once(
                F.concat(F.lit(template.begin), F.array_join(parts, "")), build_result
            )

        return bind_once(
            F.flatten(
                F.transform(source_turns, lambda turn: template.frame(turn, level))
            ),
            join_and_validate,
        )

    null_result = F.lit(None).cast(
        "struct<formatted:string,loss_spans:array<struct<start:int,end:int>>,escape_level:int>"
    )
    first_valid = F.aggregate(
        F.lit(list(LEVELS)),
        null_result,
        lambda acc, level: F.coalesce(acc, try_render(level)),
    )
    round_trip_error = F.raise_error(
        F.concat(F.lit("No escaping makes this conversation read back: "), "conv_id")
    )
    return expand_struct(chats_df, F.coalesce(first_valid, round_trip_error)).drop(
        "turns"
    )


def parse_chats(
    chats_df: DataFrame, template: ChatTemplate = INST_TEMPLATE
) -> DataFrame:
    """Add `turns`, parsed from `formatted`, and `loss_texts`, the unescaped text of each span in `loss_spans`."""

    def extract_loss_texts(formatted_bytes: Column) -> Column:
        span_bytes = F.transform(
            "loss_spans",
            lambda span: F.substring(
                formatted_bytes, span.start + 1, span.end - span.start
            ),
        )
        return F.transform(
            span_bytes, lambda part: template.unescape(part.cast("string"))
        )

    formatted = F.col("formatted")
    return chats_df.withColumns(
        {
            "turns": template.parse(formatted),
            "loss_texts": bind_once(formatted.cast("binary"), extract_loss_texts),
        }
    )


def _loss_spans(
    turns: Column, parts: Column, offset: int, loss_roles: Sequence[str]
) -> Column:
    """Compute the text byte spans of turns in `loss_roles`. `parts` holds a prefix, text and suffix for each turn."""

    def build_spans(end_offsets: Column) -> Column:
        def build_turn_span(turn: Column, turn_index: Column) -> Column:
            start, end = (
                offset + end_offsets[3 * turn_index + part_index]
                for part_index in (0, 1)
            )
            return F.when(
                turn["role"].isin(*loss_roles),
                F.struct(start.alias("start"), end.alias("end")),
            )

        return F.filter(F.transform(turns, build_turn_span), F.isnotnull)

    return bind_once(
        _prefix_sums(F.transform(parts, F.octet_length), F.size(parts)), build_spans
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one at a time would copy the array for every element."""
    strides = F.transform(
        F.sequence(F.lit(0), F.log2(size).cast("int")),
        lambda power: F.pow(2, power).cast("int"),
    )

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(strides, values, scan_step)


def _strip_delimiters(text: Column, opening: str, closing: str) -> Column:
    """Strip `opening` and `closing` from the ends of `text`, or return null if either is missing."""
    inner_length = F.length(text) - len(opening) - len(closing)
    is_delimited = (
        text.startswith(opening) & text.endswith(closing) & (inner_length >= 0)
    )
    return F.when(
        is_delimited, F.substring(text, F.lit(len(opening) + 1), inner_length)
    )


def _alternation_pattern(strings: Sequence[str]) -> str:
    """Build a regex for any of the strings. A leading character class rejects most positions before any branch runs."""
    branches = (
        f"(?<={re.escape(string[0])}){re.escape(string[1:])}" for string in strings
    )
    return f"{_first_char_class(strings)}(?:{'|'.join(branches)})"


def _first_char_class(strings: Sequence[str]) -> str:
    return f"[{re.escape(''.join(sorted({string[0] for string in strings})))}]"
